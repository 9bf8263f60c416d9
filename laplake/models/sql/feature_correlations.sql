-- The row of nulls gives an empty table its 66 pairs too.
-- needs: model_examples
WITH numbered AS (
    SELECT row_number() OVER () AS example, COLUMNS(* EXCLUDE (session_uid, lap_num))::DOUBLE
    FROM model_examples
    UNION ALL BY NAME
    SELECT 0 AS example
), cells AS MATERIALIZED (
    FROM numbered UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (example))))
)
SELECT a.feature AS column_a, b.feature AS column_b,
    count(a.x) AS row_count,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.example = b.example AND a.feature < b.feature
GROUP BY ALL
