-- Clean frames with all fields of both packets.
-- needs: telemetry_packets, lap_packets
WITH t AS (
    SELECT DISTINCT ON (session_uid, overall_frame_id) * FROM telemetry_packets ORDER BY capture_id
), l AS (
    SELECT DISTINCT ON (session_uid, overall_frame_id) * FROM lap_packets ORDER BY capture_id
)
SELECT t.* EXCLUDE (capture_id),
    t.capture_id AS telemetry_capture_id,
    l.capture_id AS lap_capture_id,
    l.last_lap_ms, l.lap_ms, l.sector1_ms, l.sector1_sc, l.sector2_ms, l.sector2_sc,
    l.lap_distance_m, l.lap_num, l.pit_status, l.pit_stops, l.lap_invalid, l.car_position,
    l.pit_lane_ms, l.pit_stop_ms
FROM t JOIN l ON t.session_uid = l.session_uid AND t.overall_frame_id = l.overall_frame_id
WHERE t.session_ms IS NOT NULL
    AND isfinite(throttle) AND isfinite(steer) AND isfinite(brake)
    AND isfinite(tyre_pressure_1) AND isfinite(tyre_pressure_2)
    AND isfinite(tyre_pressure_3) AND isfinite(tyre_pressure_4)
    AND isfinite(lap_distance_m) AND isfinite(total_distance) AND isfinite(safety_car_delta)
    AND lap_distance_m >= 0
