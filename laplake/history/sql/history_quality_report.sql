-- needs: history_cells
WITH required(table_name, column_name) AS (
    VALUES ('drivers', 'dob'), ('races', 'race_date'), ('race_results', 'points'),
        ('lap_times', 'lap')
), ranges(table_name, column_name, low, high) AS (
    VALUES ('circuits', 'lat', -90, 90), ('circuits', 'lng', -180, 180),
        ('race_results', 'points', 0, 50), ('lap_times', 'lap_ms', 1, 3600000)
), parents(parent, column_name) AS (
    VALUES ('seasons', 'season_id'), ('circuits', 'circuit_id'), ('races', 'race_id'),
        ('drivers', 'driver_id'), ('constructors', 'constructor_id'),
        ('finish_statuses', 'status_id')
), known AS (
    SELECT DISTINCT column_name, cell, true AS is_known
    FROM history_cells JOIN parents USING (column_name)
    WHERE table_name = parent
)
SELECT table_name, column_name, 'not_null' AS rule_kind, count(is_cell) AS row_count,
    count(is_cell) - count(present) AS failed_rows
FROM history_cells JOIN required USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'in_range', count(is_cell),
    count(present) FILTER (
        NOT is_decimal OR TRY_CAST(trim(cell, ' ') AS DECIMAL(18, 9)) NOT BETWEEN low AND high
    )
FROM history_cells JOIN ranges USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(is_cell), count(cell) - count(is_known)
FROM history_cells JOIN parents USING (column_name) LEFT JOIN known USING (column_name, cell)
WHERE table_name <> parent
GROUP BY ALL
UNION ALL
SELECT 'race_results', 'race_id,driver_id', 'unique_key', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY race_id, driver_id) AS copies FROM race_results)
UNION ALL
SELECT 'lap_times', 'race_id,driver_id,lap', 'unique_key', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY race_id, driver_id, lap) AS copies FROM lap_times)
UNION ALL
SELECT 'pit_stops', 'race_id,driver_id,stop_no', 'unique_key', count(*),
    count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY race_id, driver_id, stop_no) AS copies FROM pit_stops)
