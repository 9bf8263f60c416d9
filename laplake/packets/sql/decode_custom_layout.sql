-- needs: good_packets
WITH settings AS (
    SELECT *, CASE WHEN byte_count >= 35 THEN backwards END AS whole
    FROM good_packets
    WHERE packet_id = 1
)
SELECT capture_id, session_uid, frame_id,
    ('0x' || substr(whole, -2 * 30, 2))::INTEGER AS weather,
    (('0x' || substr(whole, -2 * 31, 2))::INTEGER + 128) % 256 - 128 AS track_temp,
    (('0x' || substr(whole, -2 * 32, 2))::INTEGER + 128) % 256 - 128 AS air_temp,
    ('0x' || substr(whole, -2 * 33, 2))::INTEGER AS total_laps,
    ('0x' || substr(whole, -2 * 35, 4))::INTEGER AS track_length_m
FROM settings
