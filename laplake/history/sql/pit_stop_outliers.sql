WITH stops AS (
    SELECT race_id, driver_id, stop_no, TRY_CAST(stop_ms AS INTEGER) AS stop_ms
    FROM (SELECT DISTINCT * FROM pit_stops)
    WHERE regexp_full_match(stop_ms, ' *-?[0-9]{1,9} *')
)
SELECT *,
    quantile_cont(stop_ms::DOUBLE, 0.25) OVER (PARTITION BY race_id) AS q1_ms,
    quantile_cont(stop_ms::DOUBLE, 0.75) OVER (PARTITION BY race_id) AS q3_ms
FROM stops
QUALIFY stop_ms < q1_ms - 3 * (q3_ms - q1_ms) OR stop_ms > q3_ms + 3 * (q3_ms - q1_ms)
