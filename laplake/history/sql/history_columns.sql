-- The columns of the history tables.
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
    NOT ends_with(column_name, '_id') AS is_text
FROM information_schema.columns
WHERE table_name IN (
    'circuits', 'constructors', 'finish_statuses', 'drivers', 'seasons', 'races', 'race_results',
    'lap_times', 'pit_stops', 'driver_standings'
)
