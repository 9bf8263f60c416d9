-- needs: clean_frame_rows
WITH levelled AS (
    SELECT *, avg(speed) OVER (PARTITION BY session_uid, lap_num) AS lap_level
    FROM clean_frame_rows
    QUALIFY lap_level > 0
)
SELECT session_uid, overall_frame_id, lap_num, speed, lap_level,
    avg(speed / lap_level) OVER (PARTITION BY session_uid, floor(lap_distance_m::DOUBLE / 100))
        AS seasonal_index,
    lap_level * seasonal_index AS expected_speed
FROM levelled
