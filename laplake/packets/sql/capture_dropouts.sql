-- needs: telemetry_packets
SELECT session_uid,
    lag(session_ms) OVER (PARTITION BY session_uid ORDER BY session_ms) AS from_ms,
    session_ms AS to_ms,
    to_ms - from_ms AS gap_ms
FROM (SELECT DISTINCT session_uid, session_ms FROM telemetry_packets WHERE session_ms IS NOT NULL)
QUALIFY gap_ms > 5000
