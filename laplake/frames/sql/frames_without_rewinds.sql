-- needs: final_frame_rows
SELECT session_uid, frame_id, overall_frame_id, lap_num, lap_ms, lap_distance_m, speed,
    max(lap_ms / 1000) OVER (PARTITION BY session_uid, lap_num) AS target_lap_s
FROM final_frame_rows
