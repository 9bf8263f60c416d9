-- needs: clean_frame_rows, lap_rows
WITH sectors AS (
    SELECT DISTINCT ON (session_uid, lap_num) session_uid, lap_num, lap_time_ms,
        sector1_sc * 60000::BIGINT + sector1_ms AS first_sector_ms,
        sector2_sc * 60000::BIGINT + sector2_ms AS second_sector_ms,
        lap_time_ms - first_sector_ms - second_sector_ms AS third_sector_ms
    FROM clean_frame_rows JOIN lap_rows USING (session_uid, lap_num)
    WHERE is_valid
    ORDER BY overall_frame_id DESC
)
SELECT *,
    min(first_sector_ms) OVER laps + min(second_sector_ms) OVER laps
        + min(third_sector_ms) OVER laps AS ideal_lap_ms
FROM sectors
WHERE first_sector_ms > 0 AND second_sector_ms > 0 AND third_sector_ms > 0
WINDOW laps AS (PARTITION BY session_uid)
