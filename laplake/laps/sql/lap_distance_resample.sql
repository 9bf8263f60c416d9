-- needs: clean_frame_rows
WITH points AS (
    SELECT DISTINCT ON (session_uid, lap_num, metres) session_uid, lap_num,
        abs(lap_distance_m::DOUBLE) AS metres, lap_ms, speed,
        throttle::DOUBLE * 100 AS throttle_pct, brake::DOUBLE * 100 AS brake_pct
    FROM clean_frame_rows
    ORDER BY overall_frame_id DESC
), marks AS (
    SELECT session_uid, lap_num, unnest(range(0, 10001, 50))::DOUBLE AS metres
    FROM (SELECT DISTINCT session_uid, lap_num FROM points)
), spans AS (
    SELECT marks.*, below, above,
        CASE WHEN above.metres = below.metres THEN 0
            ELSE (marks.metres - below.metres) / (above.metres - below.metres) END AS part
    FROM marks
    ASOF JOIN points below ON marks.session_uid = below.session_uid
        AND marks.lap_num = below.lap_num AND marks.metres >= below.metres
    ASOF JOIN points above ON marks.session_uid = above.session_uid
        AND marks.lap_num = above.lap_num AND marks.metres <= above.metres
)
SELECT session_uid, lap_num, metres::INTEGER AS mark_m,
    below.lap_ms + (above.lap_ms - below.lap_ms) * part AS elapsed_ms,
    below.speed + (above.speed - below.speed) * part AS speed,
    below.throttle_pct + (above.throttle_pct - below.throttle_pct) * part AS throttle_pct,
    below.brake_pct + (above.brake_pct - below.brake_pct) * part AS brake_pct
FROM spans
