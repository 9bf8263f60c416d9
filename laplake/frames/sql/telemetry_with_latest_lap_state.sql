-- needs: telemetry_packets, lap_packets
WITH t AS (
    SELECT DISTINCT capture_id, session_uid, overall_frame_id, speed FROM telemetry_packets
), l AS (
    SELECT DISTINCT ON (session_uid, overall_frame_id) * FROM lap_packets ORDER BY capture_id
)
SELECT t.*, t.overall_frame_id - l.overall_frame_id AS frames_behind, l.lap_num, l.lap_ms,
    l.lap_distance_m
FROM t ASOF LEFT JOIN l
    ON t.session_uid = l.session_uid AND t.overall_frame_id >= l.overall_frame_id
