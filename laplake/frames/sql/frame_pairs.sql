-- Silver rows together with the capture details of their two packets.
-- needs: telemetry_packets, lap_packets
SELECT t.* EXCLUDE (capture_id, rig_id, captured_at, landed_at, payload),
    printf('%02d:%02d:%02d.%03d', t.session_ms // 3600000, t.session_ms // 60000 % 60,
        t.session_ms // 1000 % 60, t.session_ms % 1000) AS session_clock,
    l.last_lap_ms, l.lap_ms, l.sector1_ms, l.sector1_sc, l.sector2_ms, l.sector2_sc,
    l.lap_distance_m, l.total_distance, l.lap_num, l.sector,
    t.capture_id AS telemetry_capture_id,
    l.capture_id AS lap_capture_id,
    date_trunc('week', greatest(t.landed_at, l.landed_at))::DATE AS load_week
FROM telemetry_packets t
JOIN lap_packets l ON t.session_uid = l.session_uid AND t.frame_id = l.frame_id
WHERE l.lap_distance_m >= 0
