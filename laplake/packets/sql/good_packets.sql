-- Good packets with their header. `backwards` is the packet in hex with its bytes reversed, so a
-- little-endian field that ends n bytes into the packet is the number 2n digits from its end.
-- needs: screened_lines
WITH reversed AS (
    SELECT capture_id, rig_id, captured_at, landed_at, payload, byte_count,
        regexp_replace(reverse(digits), '(.)(.)', '\2\1', 'g') AS backwards
    FROM screened_lines
    WHERE reason IS NULL
)
SELECT *,
    ('0x' || substr(backwards, -2 * 2, 4))::INTEGER AS packet_format,
    ('0x' || substr(backwards, -2 * 3, 2))::INTEGER AS game_year,
    ('0x' || substr(backwards, -2 * 4, 2))::INTEGER AS game_major,
    ('0x' || substr(backwards, -2 * 5, 2))::INTEGER AS game_minor,
    ('0x' || substr(backwards, -2 * 6, 2))::INTEGER AS packet_version,
    ('0x' || substr(backwards, -2 * 7, 2))::INTEGER AS packet_id,
    ('0x' || substr(backwards, -2 * 15, 16))::UBIGINT::VARCHAR AS session_uid,
    ('0x' || substr(backwards, -2 * 19, 8))::UINTEGER::BIT::FLOAT AS session_time_s,
    ('0x' || substr(backwards, -2 * 23, 8))::BIGINT AS frame_id,
    ('0x' || substr(backwards, -2 * 27, 8))::BIGINT AS overall_frame_id,
    ('0x' || substr(backwards, -2 * 28, 2))::INTEGER AS player_car_index,
    ('0x' || substr(backwards, -2 * 29, 2))::INTEGER AS secondary_player_index,
    CASE WHEN session_time_s >= 0 AND session_time_s::DOUBLE < 1e9
        THEN floor(session_time_s::DOUBLE * 1000)::BIGINT END AS session_ms
FROM reversed
