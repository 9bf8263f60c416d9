-- needs: frame_pairs
SELECT DISTINCT telemetry_capture_id, lap_capture_id, load_week, session_uid, frame_id, speed,
    lap_num, lap_ms, lap_distance_m
FROM frame_pairs
