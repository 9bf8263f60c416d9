-- needs: silver_rows, lap_rows
SELECT session_uid, lap_num,
    max(lap_ms) AS target_ms,
    lap_time_ms AS reported_ms,
    target_ms - reported_ms AS error_ms,
    CASE
        WHEN reported_ms IS NULL THEN 'untimed'
        WHEN error_ms BETWEEN -1000 AND 1000 THEN 'close'
        ELSE 'off'
    END AS verdict
FROM silver_rows LEFT JOIN lap_rows USING (session_uid, lap_num)
GROUP BY session_uid, lap_num, lap_time_ms
