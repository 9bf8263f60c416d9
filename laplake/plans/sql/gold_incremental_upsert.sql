-- needs: labelled_pairs
SELECT session_uid, lap_num,
    count(*) AS gold_rows,
    min(target_lap_s) AS min_target_s,
    max(target_lap_s) AS max_target_s,
    min(load_week) AS first_week,
    max(load_week) AS last_week
FROM labelled_pairs
GROUP BY ALL
