-- In `left_out`, a set bit stands for a column outside the set; the first column is the highest.
WITH counted AS (
    SELECT 'lap_times' AS table_name,
        ['race_id', 'driver_id', 'lap', 'track_position', 'lap_time', 'lap_ms'] AS names,
        grouping(race_id, driver_id, lap, track_position, lap_time, lap_ms) AS left_out
    FROM lap_times
    GROUP BY CUBE (race_id, driver_id, lap, track_position, lap_time, lap_ms)
    UNION ALL
    SELECT 'pit_stops',
        ['race_id', 'driver_id', 'stop_no', 'lap', 'time_of_day', 'duration', 'stop_ms'],
        grouping(race_id, driver_id, stop_no, lap, time_of_day, duration, stop_ms)
    FROM pit_stops
    GROUP BY CUBE (race_id, driver_id, stop_no, lap, time_of_day, duration, stop_ms)
), near_keys AS (
    SELECT table_name, names, left_out, count(*) AS distinct_keys,
        max(count(*)) OVER (PARTITION BY table_name) AS distinct_rows
    FROM counted
    WHERE bit_count(left_out) < len(names)
    GROUP BY table_name, names, left_out
    QUALIFY distinct_keys * 100 >= distinct_rows * 99
)
SELECT table_name,
    array_to_string(
        list_filter(names, lambda name, i: (left_out >> (len(names) - i)) & 1 = 0), ','
    ) AS key_columns,
    distinct_keys, distinct_rows
FROM near_keys own
WHERE NOT EXISTS (
    FROM near_keys smaller
    WHERE smaller.table_name = own.table_name AND smaller.left_out <> own.left_out
        AND smaller.left_out & own.left_out = own.left_out
)
