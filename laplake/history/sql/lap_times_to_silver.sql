WITH typed AS (
    SELECT race_id, driver_id,
        TRY_CAST(regexp_extract(COLUMNS(['lap', 'track_position', 'lap_ms']),
            '^ *(-?[0-9]{1,9}) *$', 1) AS INTEGER)
    FROM lap_times
)
SELECT race_id, driver_id, lap, track_position, lap_ms,
    printf('%02d:%02d:%02d.%03d', lap_ms // 3600000, lap_ms // 60000 % 60, lap_ms // 1000 % 60,
        lap_ms % 1000) AS lap_clock,
    count(*) OVER (PARTITION BY race_id, driver_id, lap) AS source_rows
FROM typed
WHERE driver_id IS NOT NULL AND lap >= 1 AND lap_ms >= 1
QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id, lap ORDER BY lap_ms, track_position NULLS LAST
) = 1
