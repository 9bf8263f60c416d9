-- needs: clean_frame_rows
WITH timed AS (
    SELECT *,
        lead(session_ms) OVER (PARTITION BY session_uid ORDER BY overall_frame_id)
            - session_ms AS ms
    FROM clean_frame_rows
)
SELECT session_uid, gear,
    sum(ms)::BIGINT AS time_ms,
    sum(ms) * 100 / sum(sum(ms)) OVER (PARTITION BY session_uid) AS time_pct,
    sum(ms * rpm) / sum(ms) AS mean_rpm
FROM timed
WHERE ms BETWEEN 1 AND 5000
GROUP BY session_uid, gear
