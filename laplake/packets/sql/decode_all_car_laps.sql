-- needs: good_packets
WITH cars AS (
    SELECT *, unnest(range(least((byte_count - 29) // 50, 22)))::INTEGER AS car_index
    FROM good_packets
    WHERE packet_id = 2
)
SELECT capture_id, session_uid, frame_id, car_index,
    car_index = player_car_index AS is_player,
    ('0x' || substr(backwards, -2 * (50 * car_index + 60), 2))::INTEGER AS car_position,
    ('0x' || substr(backwards, -2 * (50 * car_index + 61), 2))::INTEGER AS lap_num,
    ('0x' || substr(backwards, -2 * (50 * car_index + 37), 8))::BIGINT AS lap_ms,
    ('0x' || substr(backwards, -2 * (50 * car_index + 33), 8))::BIGINT AS last_lap_ms,
    ('0x' || substr(backwards, -2 * (50 * car_index + 51), 8))::UINTEGER::BIT::FLOAT
        AS lap_distance_m,
    ('0x' || substr(backwards, -2 * (50 * car_index + 62), 2))::INTEGER AS pit_status
FROM cars
WHERE substr(backwards, -2 * (50 * car_index + 79), 100) <> repeat('0', 100)
