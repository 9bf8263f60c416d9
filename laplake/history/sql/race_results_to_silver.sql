-- needs: current_results
SELECT race_id, driver_id, result_id, grid, finish_position, points::DOUBLE AS points, laps,
    race_ms,
    TRY_CAST(regexp_extract(race_date, '^ *((19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE)
        AS race_date,
    nullif(nullif(trim(circuit_name, ' '), ''), '\N') AS circuit_name,
    nullif(nullif(trim(surname, ' '), ''), '\N') AS surname,
    nullif(nullif(trim(constructor_name, ' '), ''), '\N') AS constructor_name,
    nullif(nullif(trim(status_text, ' '), ''), '\N') AS status_text
FROM current_results
LEFT JOIN races USING (race_id)
LEFT JOIN circuits USING (circuit_id)
LEFT JOIN drivers USING (driver_id)
LEFT JOIN constructors USING (constructor_id)
LEFT JOIN finish_statuses USING (status_id)
