-- needs: good_packets
WITH located AS (
    SELECT *,
        CASE WHEN byte_count >= 90 + 61 * player_car_index THEN 61 * player_car_index END AS shift
    FROM good_packets
    WHERE packet_id = 6
)
SELECT capture_id, session_uid, frame_id, player_car_index,
    ('0x' || substr(backwards, -2 * (shift + 31), 4))::INTEGER AS speed,
    ('0x' || substr(backwards, -2 * (shift + 35), 8))::UINTEGER::BIT::FLOAT AS throttle,
    ('0x' || substr(backwards, -2 * (shift + 39), 8))::UINTEGER::BIT::FLOAT AS steer,
    ('0x' || substr(backwards, -2 * (shift + 43), 8))::UINTEGER::BIT::FLOAT AS brake,
    (('0x' || substr(backwards, -2 * (shift + 45), 2))::INTEGER + 128) % 256 - 128 AS gear,
    ('0x' || substr(backwards, -2 * (shift + 47), 4))::INTEGER AS rpm,
    ('0x' || substr(backwards, -2 * (shift + 48), 2))::INTEGER AS drs,
    ('0x' || substr(backwards, -2 * (shift + 70), 4))::INTEGER AS engine_temp
FROM located
