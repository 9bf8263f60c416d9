-- needs: clean_frame_rows
WITH marked AS (
    SELECT *,
        count(*) FILTER (brake <= 0)
            OVER (PARTITION BY session_uid, lap_num ORDER BY overall_frame_id) AS releases
    FROM clean_frame_rows
)
SELECT session_uid, lap_num,
    (row_number() OVER (PARTITION BY session_uid, lap_num ORDER BY releases))::INTEGER AS zone_no,
    count(*) AS frames,
    arg_min(lap_distance_m, overall_frame_id) AS start_m,
    arg_max(lap_distance_m, overall_frame_id) AS end_m,
    arg_min(speed, overall_frame_id) AS entry_speed,
    min(speed) AS min_speed,
    max(brake::DOUBLE * 100) AS peak_brake_pct
FROM marked
WHERE brake > 0
GROUP BY session_uid, lap_num, releases
