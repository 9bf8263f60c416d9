-- needs: lap_distance_resample, best_laps
SELECT own.session_uid, own.lap_num, own.mark_m, best_lap_num, own.elapsed_ms,
    best.elapsed_ms AS best_elapsed_ms,
    own.elapsed_ms - best.elapsed_ms AS delta_ms
FROM lap_distance_resample own
JOIN best_laps ON best_laps.session_uid = own.session_uid
JOIN lap_distance_resample best ON best.session_uid = own.session_uid
    AND best.lap_num = best_lap_num AND best.mark_m = own.mark_m
WHERE own.lap_num <> best_lap_num
