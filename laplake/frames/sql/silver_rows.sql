-- The columns of the silver table.
-- needs: frame_pairs
SELECT * EXCLUDE (session_ms, telemetry_capture_id, lap_capture_id, load_week) FROM frame_pairs
