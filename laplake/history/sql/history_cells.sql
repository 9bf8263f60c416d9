-- Every history value as text, with what it reads as. A column of an empty table has one row in
-- which `is_cell` is null.
-- needs: history_columns
WITH cells AS (
    SELECT 'circuits' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM circuits)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'constructors' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM constructors)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'finish_statuses' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM finish_statuses)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'drivers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM drivers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'seasons' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM seasons)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'races' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM races)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'race_results' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM race_results)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lap_times' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM lap_times)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pit_stops' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM pit_stops)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'driver_standings' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM driver_standings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT *,
    CASE WHEN trim(cell, ' ') NOT IN ('', '\N') THEN cell END AS present,
    regexp_full_match(trim(cell, ' '), '-?[0-9]{1,9}') AS is_integer,
    regexp_full_match(trim(cell, ' '), '-?[0-9]{1,9}(\.[0-9]{1,9})?') AS is_decimal,
    regexp_full_match(trim(cell, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND year(TRY_CAST(cell AS DATE)) BETWEEN 1900 AND 2099 AS is_date
FROM history_columns
LEFT JOIN (SELECT *, true AS is_cell FROM cells) USING (table_name, column_name)
