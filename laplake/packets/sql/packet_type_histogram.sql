-- needs: good_packets
SELECT packet_id, count(*) AS packets FROM good_packets GROUP BY ALL ORDER BY packet_id
