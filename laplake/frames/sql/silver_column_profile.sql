-- The row of nulls gives an empty table its 52 rows too.
-- needs: silver_rows
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (session_uid, session_clock))::DOUBLE FROM silver_rows
    UNION ALL BY NAME
    SELECT NULL::DOUBLE AS speed
)
SELECT column_name,
    count(number) AS row_count,
    count(*) FILTER (NOT isfinite(number)) AS nonfinite_count,
    count(DISTINCT number) FILTER (isfinite(number)) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
