-- needs: lap_times_to_silver
WITH moves AS (
    SELECT now.race_id, now.driver_id, now.lap, now.lap_ms,
        earlier.track_position AS position_before, now.track_position AS position_after
    FROM lap_times_to_silver now
    JOIN lap_times_to_silver earlier USING (race_id, driver_id)
    WHERE earlier.lap = now.lap - 1 AND least(earlier.track_position, now.track_position) >= 1
)
SELECT a.race_id, a.lap, a.driver_id, b.driver_id AS passed_driver_id, a.position_before,
    a.position_after, b.lap_ms - a.lap_ms AS gained_ms,
    CASE WHEN EXISTS (
        FROM pit_stops stop
        WHERE stop.race_id = b.race_id AND stop.driver_id = b.driver_id
            AND TRY_CAST(regexp_extract(stop.lap, '^ *(-?[0-9]{1,9}) *$', 1) AS INTEGER) = b.lap
    ) THEN 'pit' ELSE 'track' END AS kind
FROM moves a JOIN moves b ON a.race_id = b.race_id AND a.lap = b.lap
WHERE a.position_before > b.position_before AND a.position_after < b.position_after
