-- needs: good_packets
SELECT session_uid, packet_id, frame_id,
    count(*) AS packets,
    count(DISTINCT capture_id) AS capture_ids,
    count(DISTINCT overall_frame_id) AS overall_frames,
    CASE
        WHEN overall_frames > 1 THEN 'rewind'
        WHEN capture_ids > 1 THEN 'heard_twice'
        ELSE 'stored_twice'
    END AS cause
FROM good_packets
WHERE packet_id IN (2, 6)
GROUP BY session_uid, packet_id, frame_id
HAVING packets > 1
