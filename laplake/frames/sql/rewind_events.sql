-- needs: telemetry_packets, lap_packets
WITH packets AS (
    SELECT session_uid, overall_frame_id, capture_id, frame_id, session_ms, speed
    FROM telemetry_packets
    UNION ALL BY NAME
    SELECT session_uid, overall_frame_id, capture_id, frame_id, session_ms, lap_num, lap_distance_m
    FROM lap_packets
), frames AS (
    SELECT session_uid, overall_frame_id,
        arg_min(COLUMNS(['frame_id', 'session_ms', 'lap_num', 'lap_distance_m', 'speed']),
            capture_id)
    FROM packets
    GROUP BY session_uid, overall_frame_id
)
SELECT session_uid, overall_frame_id,
    lag(frame_id) OVER driven AS from_frame_id,
    lag(session_ms) OVER driven AS from_session_ms,
    lag(lap_num) OVER driven AS from_lap_num,
    lag(lap_distance_m) OVER driven AS from_lap_distance_m,
    lag(speed) OVER driven AS from_speed,
    frame_id, session_ms, lap_num, lap_distance_m, speed,
    from_session_ms - session_ms AS undone_ms,
    overall_frame_id - frame_id - lag(overall_frame_id - frame_id) OVER driven AS undone_frames
FROM frames
WINDOW driven AS (PARTITION BY session_uid ORDER BY overall_frame_id)
QUALIFY undone_frames > 0
