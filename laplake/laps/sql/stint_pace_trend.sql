-- needs: clean_frame_rows, lap_rows
WITH laps AS (
    SELECT session_uid, lap_num, lap_time_ms, min(pit_stops) AS stint, count(*) AS frames,
        avg(tyre_surface_temp_1 + tyre_surface_temp_2 + tyre_surface_temp_3 + tyre_surface_temp_4)
            / 4 AS tyre_temp
    FROM clean_frame_rows JOIN lap_rows USING (session_uid, lap_num)
    WHERE is_valid
    GROUP BY ALL
)
SELECT session_uid, stint,
    count(*) AS laps,
    min(lap_num) AS first_lap,
    avg(lap_time_ms) AS mean_lap_ms,
    CASE WHEN count(*) > 1 THEN regr_slope(lap_time_ms, lap_num) END AS slope_ms_per_lap,
    sum(tyre_temp * frames) / sum(frames) AS mean_tyre_temp
FROM laps
GROUP BY ALL
