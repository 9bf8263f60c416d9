-- Each session's most often reported track length.
-- needs: decode_custom_layout
SELECT session_uid, track_length_m AS track_m
FROM decode_custom_layout
WHERE track_length_m > 0
GROUP BY session_uid, track_length_m
QUALIFY row_number() OVER (PARTITION BY session_uid ORDER BY count(*) DESC, track_m DESC) = 1
