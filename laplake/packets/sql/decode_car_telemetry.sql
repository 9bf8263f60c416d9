-- needs: telemetry_packets
SELECT * EXCLUDE (capture_id, rig_id, captured_at, landed_at, payload, session_ms)
FROM telemetry_packets
