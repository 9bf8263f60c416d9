-- needs: lap_rows
WITH RECURSIVE numbered AS (
    SELECT session_uid, lap_time_ms,
        row_number() OVER (PARTITION BY session_uid ORDER BY lap_num) AS laps
    FROM lap_rows
    WHERE is_valid
), steps AS (
    SELECT session_uid, laps, unnest(range(10, 101, 10))::INTEGER AS weight_pct,
        lap_time_ms::DOUBLE AS forecast_ms, 0::DOUBLE AS miss
    FROM numbered
    WHERE laps = 1
    UNION ALL
    SELECT later.session_uid, later.laps, weight_pct,
        forecast_ms + weight_pct / 100 * (lap_time_ms - forecast_ms), lap_time_ms - forecast_ms
    FROM steps
    JOIN numbered later ON later.session_uid = steps.session_uid AND later.laps = steps.laps + 1
)
SELECT DISTINCT ON (session_uid) session_uid, laps, weight_pct, forecast_ms
FROM steps
WHERE weight_pct = (
    SELECT weight_pct FROM steps GROUP BY weight_pct ORDER BY fsum(miss * miss), weight_pct LIMIT 1
)
ORDER BY laps DESC
