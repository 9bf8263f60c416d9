-- needs: labelled_pairs
SELECT session_uid, lap_num, speed, throttle_pct, steer, brake_pct, gear, rpm, drs, rev_lights_pct,
    engine_temp, lap_s, lap_distance_m, lap_progress_pct, lap_clock, session_clock, target_lap_s
FROM labelled_pairs
WHERE session_uid = '17406128359920471803'
