-- needs: best_laps, track_lengths
SELECT track_m,
    (row_number() OVER (PARTITION BY track_m ORDER BY best_ms, session_uid))::INTEGER AS place,
    session_uid,
    best_lap_num AS lap_num,
    best_ms AS lap_time_ms,
    printf('%02d:%02d:%02d.%03d', best_ms // 3600000, best_ms // 60000 % 60, best_ms // 1000 % 60,
        best_ms % 1000) AS lap_clock
FROM best_laps JOIN track_lengths USING (session_uid)
QUALIFY place <= 10
