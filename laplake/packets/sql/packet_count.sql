SELECT count(*) AS packets FROM packet_capture
