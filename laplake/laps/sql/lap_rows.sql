-- Laps with clean frames, with their time and validity.
-- needs: clean_frame_rows
WITH laps AS (
    SELECT session_uid, lap_num,
        arg_max(last_lap_ms, overall_frame_id) AS reported_ms,
        bool_and(lap_invalid = 0 AND pit_status = 0) AS is_clean
    FROM clean_frame_rows
    GROUP BY ALL
)
SELECT own.session_uid, own.lap_num,
    nullif(later.reported_ms, 0) AS lap_time_ms,
    lap_time_ms IS NOT NULL AND own.is_clean AS is_valid
FROM laps own
LEFT JOIN laps later ON later.session_uid = own.session_uid AND later.lap_num = own.lap_num + 1
