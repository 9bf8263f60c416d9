-- needs: labelled_pairs
SELECT session_uid, lap_num, lap_ms // 1000 AS lap_second, lap_ms, frame_id, lap_distance_m,
    lap_clock
FROM labelled_pairs
QUALIFY row_number() OVER (
    PARTITION BY session_uid, lap_num, lap_second ORDER BY lap_ms, frame_id, lap_distance_m
) = 1
