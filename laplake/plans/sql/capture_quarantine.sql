-- needs: screened_lines
SELECT capture_id, rig_id, payload, reason, byte_count FROM screened_lines WHERE reason IS NOT NULL
