-- The latest result of each race and driver, typed.
SELECT DISTINCT ON (race_id, driver_id) race_id, driver_id, result_id, constructor_id, status_id,
    TRY_CAST(regexp_extract(COLUMNS(['grid', 'finish_position', 'laps', 'race_ms']),
        '^ *(-?[0-9]{1,9}) *$', 1) AS INTEGER),
    TRY_CAST(regexp_extract(points, '^ *(-?[0-9]{1,9}(\.[0-9]{1,9})?) *$', 1) AS DECIMAL(18, 9))
        AS points
FROM race_results
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
ORDER BY result_id DESC
