-- Good lap packets with their first car record.
-- needs: good_packets
SELECT * EXCLUDE (backwards, byte_count),
    ('0x' || substr(backwards, -2 * 33, 8))::BIGINT AS last_lap_ms,
    ('0x' || substr(backwards, -2 * 37, 8))::BIGINT AS lap_ms,
    ('0x' || substr(backwards, -2 * 39, 4))::INTEGER AS sector1_ms,
    ('0x' || substr(backwards, -2 * 40, 2))::INTEGER AS sector1_sc,
    ('0x' || substr(backwards, -2 * 42, 4))::INTEGER AS sector2_ms,
    ('0x' || substr(backwards, -2 * 43, 2))::INTEGER AS sector2_sc,
    ('0x' || substr(backwards, -2 * 45, 4))::INTEGER AS gap_ahead_ms,
    ('0x' || substr(backwards, -2 * 47, 4))::INTEGER AS gap_leader_ms,
    ('0x' || substr(backwards, -2 * 51, 8))::UINTEGER::BIT::FLOAT AS lap_distance_m,
    ('0x' || substr(backwards, -2 * 55, 8))::UINTEGER::BIT::FLOAT AS total_distance,
    ('0x' || substr(backwards, -2 * 59, 8))::UINTEGER::BIT::FLOAT AS safety_car_delta,
    ('0x' || substr(backwards, -2 * 60, 2))::INTEGER AS car_position,
    ('0x' || substr(backwards, -2 * 61, 2))::INTEGER AS lap_num,
    ('0x' || substr(backwards, -2 * 62, 2))::INTEGER AS pit_status,
    ('0x' || substr(backwards, -2 * 63, 2))::INTEGER AS pit_stops,
    ('0x' || substr(backwards, -2 * 64, 2))::INTEGER AS sector,
    ('0x' || substr(backwards, -2 * 65, 2))::INTEGER AS lap_invalid,
    ('0x' || substr(backwards, -2 * 66, 2))::INTEGER AS penalties,
    ('0x' || substr(backwards, -2 * 67, 2))::INTEGER AS warnings,
    ('0x' || substr(backwards, -2 * 68, 2))::INTEGER AS corner_cut_warnings,
    ('0x' || substr(backwards, -2 * 69, 2))::INTEGER AS drive_through_penalties,
    ('0x' || substr(backwards, -2 * 70, 2))::INTEGER AS stop_go_penalties,
    ('0x' || substr(backwards, -2 * 71, 2))::INTEGER AS grid_position,
    ('0x' || substr(backwards, -2 * 72, 2))::INTEGER AS driver_status,
    ('0x' || substr(backwards, -2 * 73, 2))::INTEGER AS result_status,
    ('0x' || substr(backwards, -2 * 74, 2))::INTEGER AS pit_timer_active,
    ('0x' || substr(backwards, -2 * 76, 4))::INTEGER AS pit_lane_ms,
    ('0x' || substr(backwards, -2 * 78, 4))::INTEGER AS pit_stop_ms,
    ('0x' || substr(backwards, -2 * 79, 2))::INTEGER AS pit_serve_penalty
FROM good_packets
WHERE packet_id = 2
