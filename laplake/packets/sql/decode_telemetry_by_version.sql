-- needs: good_packets, telemetry_packets, telemetry_layout_check
WITH located AS (
    SELECT DISTINCT ON (capture_id) capture_id, backwards,
        contiguous_plausible > default_plausible AS is_contiguous,
        is_contiguous::INTEGER AS early
    FROM good_packets JOIN telemetry_layout_check USING (packet_format, packet_version)
    WHERE packet_id = 6
)
SELECT t.* EXCLUDE (capture_id, rig_id, captured_at, landed_at, payload, session_ms) REPLACE (
        ('0x' || substr(backwards, -2 * (64 - early), 2))::INTEGER AS tyre_surface_temp_4,
        ('0x' || substr(backwards, -2 * (65 - early), 2))::INTEGER AS tyre_inner_temp_1,
        ('0x' || substr(backwards, -2 * (66 - early), 2))::INTEGER AS tyre_inner_temp_2,
        ('0x' || substr(backwards, -2 * (67 - early), 2))::INTEGER AS tyre_inner_temp_3,
        ('0x' || substr(backwards, -2 * (68 - early), 2))::INTEGER AS tyre_inner_temp_4,
        ('0x' || substr(backwards, -2 * (70 - early), 4))::INTEGER AS engine_temp,
        ('0x' || substr(backwards, -2 * (74 - early), 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_1,
        ('0x' || substr(backwards, -2 * (78 - early), 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_2,
        ('0x' || substr(backwards, -2 * (82 - early), 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_3,
        ('0x' || substr(backwards, -2 * (86 - early), 8))::UINTEGER::BIT::FLOAT AS tyre_pressure_4,
        ('0x' || substr(backwards, -2 * (87 - early), 2))::INTEGER AS wheel_surface_1,
        ('0x' || substr(backwards, -2 * (88 - early), 2))::INTEGER AS wheel_surface_2,
        ('0x' || substr(backwards, -2 * (89 - early), 2))::INTEGER AS wheel_surface_3,
        ('0x' || substr(backwards, -2 * (90 - early), 2))::INTEGER AS wheel_surface_4
    ),
    is_contiguous
FROM telemetry_packets t JOIN located ON t.capture_id = located.capture_id
