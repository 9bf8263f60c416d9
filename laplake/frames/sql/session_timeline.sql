-- needs: labelled_pairs
SELECT session_uid,
    rank() OVER (PARTITION BY session_uid ORDER BY session_ms NULLS FIRST) AS timeline_rank,
    session_clock, lap_num, lap_clock, speed, throttle_pct, brake_pct, target_lap_s
FROM labelled_pairs
