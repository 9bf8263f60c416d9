-- needs: telemetry_packets, lap_packets
SELECT session_uid,
    count(DISTINCT frame_id) FILTER (l.capture_id IS NULL) AS telemetry_only_frames,
    count(DISTINCT frame_id) FILTER (t.capture_id IS NULL) AS lap_only_frames,
    count(DISTINCT frame_id) FILTER (t.capture_id IS NOT NULL AND l.capture_id IS NOT NULL)
        AS matched_frames,
    count(t.capture_id) FILTER (l.capture_id IS NOT NULL) AS joined_rows,
    count(t.capture_id) FILTER (l.lap_distance_m >= 0) AS silver_rows
FROM telemetry_packets t FULL JOIN lap_packets l USING (session_uid, frame_id)
GROUP BY ALL
