-- Each session's fastest valid lap.
-- needs: lap_rows
SELECT DISTINCT ON (session_uid) session_uid, lap_num AS best_lap_num, lap_time_ms AS best_ms
FROM lap_rows
WHERE is_valid
ORDER BY lap_time_ms, lap_num
