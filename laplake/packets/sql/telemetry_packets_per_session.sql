-- needs: telemetry_packets
SELECT session_uid, count(*) AS packets FROM telemetry_packets GROUP BY ALL
