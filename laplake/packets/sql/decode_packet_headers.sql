-- needs: good_packets
SELECT * EXCLUDE (rig_id, captured_at, landed_at, byte_count, backwards, session_ms)
FROM good_packets
