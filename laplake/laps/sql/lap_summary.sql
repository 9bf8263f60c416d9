-- needs: clean_frame_rows, lap_rows
WITH shifted AS (
    SELECT *,
        lag(gear) OVER (PARTITION BY session_uid, lap_num ORDER BY overall_frame_id) AS gear_before
    FROM clean_frame_rows
)
SELECT session_uid, lap_num, count(*) AS frames, lap_time_ms, is_valid,
    max(speed) AS top_speed,
    avg(speed) AS mean_speed,
    avg((throttle >= 1)::INTEGER) * 100 AS full_throttle_pct,
    avg((brake > 0)::INTEGER) * 100 AS braking_pct,
    avg((drs <> 0)::INTEGER) * 100 AS drs_pct,
    count(*) FILTER (gear <> gear_before) AS gear_changes
FROM shifted JOIN lap_rows USING (session_uid, lap_num)
GROUP BY ALL
