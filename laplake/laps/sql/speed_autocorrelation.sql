-- needs: frame_pairs
WITH series AS (
    SELECT session_uid, session_ms // 1000 AS t,
        max(speed) - avg(max(speed)) OVER (PARTITION BY session_uid) AS deviation
    FROM frame_pairs
    WHERE session_ms IS NOT NULL
    GROUP BY session_uid, t
), starts AS (
    SELECT *, unnest(range(1, 181))::INTEGER AS lag_s
    FROM (
        SELECT *, sum(deviation * deviation) OVER (PARTITION BY session_uid) AS squares FROM series
    )
)
SELECT starts.session_uid, lag_s,
    count(*) AS pairs,
    sum(starts.deviation * later.deviation) / nullif(max(squares), 0) AS autocorrelation
FROM starts
JOIN series later ON later.session_uid = starts.session_uid AND later.t = starts.t + lag_s
GROUP BY ALL
