-- needs: current_results, lap_times_to_silver
SELECT race_id, driver_id, laps AS result_laps, race_ms AS result_ms,
    count(lap_ms) AS timed_laps,
    coalesce(sum(lap_ms), 0)::BIGINT AS timed_ms,
    CASE
        WHEN result_id IS NULL THEN 'no_result'
        WHEN laps IS NULL THEN 'laps_unknown'
        WHEN timed_laps = 0 AND laps > 0 THEN 'no_laps'
        WHEN timed_laps <> laps THEN 'lap_count'
        WHEN timed_ms <> race_ms THEN 'race_time'
    END AS issue
FROM current_results FULL JOIN lap_times_to_silver USING (race_id, driver_id)
GROUP BY race_id, driver_id, result_id, laps, race_ms
HAVING issue IS NOT NULL
