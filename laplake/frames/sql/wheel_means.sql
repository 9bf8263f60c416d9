-- needs: silver_rows
SELECT session_uid, frame_id, lap_num,
    (brake_temp_1 + brake_temp_2 + brake_temp_3 + brake_temp_4) / 4 AS avg_brake_temp,
    (tyre_surface_temp_1 + tyre_surface_temp_2 + tyre_surface_temp_3 + tyre_surface_temp_4) / 4
        AS avg_tyre_surface_temp,
    (tyre_inner_temp_1 + tyre_inner_temp_2 + tyre_inner_temp_3 + tyre_inner_temp_4) / 4
        AS avg_tyre_inner_temp,
    (tyre_pressure_1::DOUBLE + tyre_pressure_2 + tyre_pressure_3 + tyre_pressure_4) / 4
        AS avg_tyre_pressure
FROM silver_rows
