-- needs: final_frame_rows
WITH marked AS (
    SELECT *,
        count(*) FILTER (pit_status = 0)
            OVER (PARTITION BY session_uid ORDER BY overall_frame_id) AS track_frames,
        printf('%02d:%02d:%02d.%03d', session_ms // 3600000, session_ms // 60000 % 60,
            session_ms // 1000 % 60, session_ms % 1000) AS session_clock
    FROM final_frame_rows
)
SELECT session_uid,
    (row_number() OVER (PARTITION BY session_uid ORDER BY track_frames))::INTEGER AS visit_no,
    count(*) AS frames,
    arg_min(lap_num, overall_frame_id) AS in_lap,
    arg_max(lap_num, overall_frame_id) AS out_lap,
    arg_min(session_clock, overall_frame_id) AS entry_clock,
    max(pit_lane_ms) AS lane_ms,
    max(pit_stop_ms) AS stopped_ms,
    arg_max(car_position, overall_frame_id) - arg_min(car_position, overall_frame_id) AS places_lost
FROM marked
WHERE pit_status > 0
GROUP BY session_uid, track_frames
