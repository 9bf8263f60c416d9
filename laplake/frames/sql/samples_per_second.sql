-- needs: labelled_pairs
SELECT session_uid, lap_num, split_part(lap_clock, '.', 1) AS clock_second, count(*) AS samples
FROM labelled_pairs
GROUP BY ALL
