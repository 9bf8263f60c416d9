-- needs: lap_packets
SELECT DISTINCT session_uid FROM lap_packets
