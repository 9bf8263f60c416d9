-- Good telemetry packets with their first car record.
-- needs: good_packets
SELECT * EXCLUDE (backwards, byte_count),
    ('0x' || substr(backwards, -2 * 31, 4))::INTEGER AS speed,
    ('0x' || substr(backwards, -2 * 35, 8))::UINTEGER::BIT::FLOAT AS throttle,
    ('0x' || substr(backwards, -2 * 39, 8))::UINTEGER::BIT::FLOAT AS steer,
    ('0x' || substr(backwards, -2 * 43, 8))::UINTEGER::BIT::FLOAT AS brake,
    ('0x' || substr(backwards, -2 * 44, 2))::INTEGER AS clutch,
    (('0x' || substr(backwards, -2 * 45, 2))::INTEGER + 128) % 256 - 128 AS gear,
    ('0x' || substr(backwards, -2 * 47, 4))::INTEGER AS rpm,
    ('0x' || substr(backwards, -2 * 48, 2))::INTEGER AS drs,
    ('0x' || substr(backwards, -2 * 49, 2))::INTEGER AS rev_lights_pct,
    ('0x' || substr(backwards, -2 * 51, 4))::INTEGER AS rev_lights_bits,
    ('0x' || substr(backwards, -2 * 53, 4))::INTEGER AS brake_temp_1,
    ('0x' || substr(backwards, -2 * 55, 4))::INTEGER AS brake_temp_2,
    ('0x' || substr(backwards, -2 * 57, 4))::INTEGER AS brake_temp_3,
    ('0x' || substr(backwards, -2 * 59, 4))::INTEGER AS brake_temp_4,
    ('0x' || substr(backwards, -2 * 60, 2))::INTEGER AS tyre_surface_temp_1,
    ('0x' || substr(backwards, -2 * 61, 2))::INTEGER AS tyre_surface_temp_2,
    ('0x' || substr(backwards, -2 * 62, 2))::INTEGER AS tyre_surface_temp_3,
    ('0x' || substr(backwards, -2 * 64, 2))::INTEGER AS tyre_surface_temp_4,
    ('0x' || substr(backwards, -2 * 65, 2))::INTEGER AS tyre_inner_temp_1,
    ('0x' || substr(backwards, -2 * 66, 2))::INTEGER AS tyre_inner_temp_2,
    ('0x' || substr(backwards, -2 * 67, 2))::INTEGER AS tyre_inner_temp_3,
    ('0x' || substr(backwards, -2 * 68, 2))::INTEGER AS tyre_inner_temp_4,
    ('0x' || substr(backwards, -2 * 70, 4))::INTEGER AS engine_temp,
    ('0x' || substr(backwards, -2 * 74, 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_1,
    ('0x' || substr(backwards, -2 * 78, 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_2,
    ('0x' || substr(backwards, -2 * 82, 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_3,
    ('0x' || substr(backwards, -2 * 86, 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_4,
    ('0x' || substr(backwards, -2 * 87, 2))::INTEGER AS wheel_surface_1,
    ('0x' || substr(backwards, -2 * 88, 2))::INTEGER AS wheel_surface_2,
    ('0x' || substr(backwards, -2 * 89, 2))::INTEGER AS wheel_surface_3,
    ('0x' || substr(backwards, -2 * 90, 2))::INTEGER AS wheel_surface_4
FROM good_packets
WHERE packet_id = 6
