-- needs: clean_frame_rows
SELECT session_uid, overall_frame_id, lap_num,
    count(*) OVER recent AS window_frames,
    avg(speed) OVER recent AS mean_speed,
    avg(throttle::DOUBLE * 100) OVER recent AS mean_throttle_pct,
    max(brake::DOUBLE * 100) OVER recent AS max_brake_pct,
    speed - lag(speed) OVER (PARTITION BY session_uid, lap_num ORDER BY overall_frame_id)
        AS speed_change
FROM clean_frame_rows
WINDOW recent AS (
    PARTITION BY session_uid, lap_num ORDER BY lap_ms RANGE BETWEEN 5000 PRECEDING AND CURRENT ROW
)
