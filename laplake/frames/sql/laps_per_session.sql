-- needs: silver_rows
SELECT session_uid, count(DISTINCT lap_num) AS laps FROM silver_rows GROUP BY ALL
