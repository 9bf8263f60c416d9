-- needs: labelled_pairs
SELECT session_uid, speed, brake_pct, throttle_pct, session_clock, lap_num, lap_s, lap_progress_pct
FROM labelled_pairs
