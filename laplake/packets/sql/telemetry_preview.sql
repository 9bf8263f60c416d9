-- needs: telemetry_packets
SELECT capture_id, payload, session_uid, frame_id, speed, throttle, steer, brake, gear, rpm
FROM telemetry_packets
ORDER BY capture_id
LIMIT 5
