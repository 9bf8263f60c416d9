-- needs: silver_rows, track_lengths
SELECT session_uid, frame_id, lap_num, lap_distance_m,
    coalesce(known.track_m, 5793) AS track_m,
    known.track_m IS NOT NULL AS track_known,
    lap_distance_m::DOUBLE / coalesce(known.track_m, 5793) * 100 AS lap_progress_pct
FROM silver_rows LEFT JOIN track_lengths known USING (session_uid)
