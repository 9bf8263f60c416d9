-- needs: good_packets
SELECT field_name, number::VARCHAR AS field_value, count(*) AS packets,
    count(DISTINCT session_uid) AS sessions
FROM good_packets UNPIVOT (number FOR field_name IN (
    packet_format, game_year, game_major, game_minor, packet_version, player_car_index,
    secondary_player_index
))
GROUP BY ALL
