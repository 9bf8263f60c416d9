-- Frame pairs with the derived gold columns.
-- needs: frame_pairs
SELECT *,
    throttle::DOUBLE * 100 AS throttle_pct,
    brake::DOUBLE * 100 AS brake_pct,
    lap_ms / 1000 AS lap_s,
    lap_distance_m::DOUBLE / 5793 * 100 AS lap_progress_pct,
    printf('%02d:%02d:%02d.%03d', lap_ms // 3600000, lap_ms // 60000 % 60, lap_ms // 1000 % 60,
        lap_ms % 1000) AS lap_clock,
    max(lap_ms / 1000) OVER (PARTITION BY session_uid, lap_num) AS target_lap_s
FROM frame_pairs
