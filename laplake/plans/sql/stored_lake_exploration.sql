-- needs: labelled_pairs
WITH sampled AS (
    SELECT *, lap_ms // 1000 AS lap_second,
        count(*) OVER (PARTITION BY session_uid, lap_num, lap_ms // 1000) AS samples
    FROM labelled_pairs
)
SELECT session_uid, lap_num, count(*) AS gold_rows, max(target_lap_s) AS target_lap_s,
    count(*) OVER (PARTITION BY session_uid) AS session_laps,
    arg_min(session_clock, session_ms) AS first_clock,
    arg_max(session_clock, session_ms) AS last_clock,
    count(DISTINCT lap_second) AS sampled_seconds,
    max(lap_second) - min(lap_second) + 1 - sampled_seconds AS empty_seconds,
    min(samples) AS min_samples, max(samples) AS max_samples
FROM sampled
GROUP BY session_uid, lap_num
