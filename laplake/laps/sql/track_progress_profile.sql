-- needs: clean_frame_rows, track_lengths
SELECT track_m,
    least(floor(lap_distance_m::DOUBLE * 100 / track_m), 99)::INTEGER AS progress_pct,
    count(*) AS frames,
    count(DISTINCT (session_uid, lap_num)) AS laps,
    median(speed) AS median_speed,
    avg(speed) AS mean_speed,
    avg(throttle::DOUBLE * 100) AS mean_throttle_pct,
    avg(brake::DOUBLE * 100) AS mean_brake_pct
FROM clean_frame_rows JOIN track_lengths USING (session_uid)
GROUP BY ALL
