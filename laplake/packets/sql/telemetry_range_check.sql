-- needs: telemetry_packets
WITH readings AS (
    SELECT session_uid, overall_frame_id,
        speed BETWEEN 0 AND 400 AS speed,
        throttle BETWEEN 0 AND 1 AS throttle,
        brake BETWEEN 0 AND 1 AS brake,
        steer BETWEEN -1 AND 1 AS steer,
        gear BETWEEN -1 AND 8 AS gear,
        rpm BETWEEN 0 AND 15000 AS rpm,
        engine_temp BETWEEN 40 AND 160 AS engine_temp,
        COLUMNS('tyre_pressure_') BETWEEN 10 AND 40
    FROM telemetry_packets
)
SELECT session_uid, channel,
    count(*) AS checked_packets,
    count(*) FILTER (NOT passes) AS failed_packets,
    min(overall_frame_id) FILTER (NOT passes) AS first_overall_frame_id
FROM readings UNPIVOT (passes FOR channel IN (COLUMNS(* EXCLUDE (session_uid, overall_frame_id))))
GROUP BY ALL
HAVING failed_packets > 0
