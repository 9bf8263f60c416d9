-- needs: good_packets
SELECT packet_format, packet_version,
    count(*) AS packets,
    count(*) FILTER (
        ('0x' || substr(backwards, -2 * 70, 4))::INTEGER BETWEEN 40 AND 160
        AND ('0x' || substr(backwards, -2 * 74, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
        AND ('0x' || substr(backwards, -2 * 78, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
        AND ('0x' || substr(backwards, -2 * 82, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
        AND ('0x' || substr(backwards, -2 * 86, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
    ) AS default_plausible,
    count(*) FILTER (
        ('0x' || substr(backwards, -2 * 69, 4))::INTEGER BETWEEN 40 AND 160
        AND ('0x' || substr(backwards, -2 * 73, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
        AND ('0x' || substr(backwards, -2 * 77, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
        AND ('0x' || substr(backwards, -2 * 81, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
        AND ('0x' || substr(backwards, -2 * 85, 8))::UINTEGER::BIT::FLOAT BETWEEN 10 AND 40
    ) AS contiguous_plausible
FROM good_packets
WHERE packet_id = 6
GROUP BY ALL
