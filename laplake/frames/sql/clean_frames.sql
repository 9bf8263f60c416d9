-- needs: clean_frame_rows
SELECT session_uid, overall_frame_id, telemetry_capture_id, lap_capture_id, frame_id, session_ms,
    speed, throttle, brake, lap_num, lap_ms, lap_distance_m, lap_invalid, pit_status
FROM clean_frame_rows
