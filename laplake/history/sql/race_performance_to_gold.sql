-- needs: current_results, lap_times_to_silver
WITH pace AS (
    SELECT race_id, driver_id, count(*) AS timed_laps, min(lap_ms) AS best_lap_ms,
        median(lap_ms) AS median_lap_ms
    FROM lap_times_to_silver
    GROUP BY ALL
), field AS (
    SELECT race_id, median(lap_ms) AS race_median_ms FROM lap_times_to_silver GROUP BY ALL
), visits AS (
    SELECT race_id, driver_id,
        count(DISTINCT TRY_CAST(regexp_extract(stop_no, '^ *(-?[0-9]{1,9}) *$', 1) AS INTEGER))
            AS stops
    FROM pit_stops
    GROUP BY ALL
)
SELECT race_id, driver_id, finish_position, coalesce(timed_laps, 0) AS timed_laps, best_lap_ms,
    median_lap_ms, race_median_ms, coalesce(stops, 0) AS stops
FROM current_results
LEFT JOIN pace USING (race_id, driver_id)
LEFT JOIN field USING (race_id)
LEFT JOIN visits USING (race_id, driver_id)
