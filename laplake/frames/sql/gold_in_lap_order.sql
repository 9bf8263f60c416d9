-- needs: labelled_pairs
SELECT rank() OVER (ORDER BY session_uid, lap_num, lap_s) AS sort_rank,
    session_uid, lap_num, lap_s, lap_clock, speed, target_lap_s
FROM labelled_pairs
