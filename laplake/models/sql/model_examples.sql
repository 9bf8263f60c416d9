-- The gold rows whose features are all finite.
-- needs: silver_to_gold
SELECT * EXCLUDE (lap_progress_pct, lap_clock)
FROM silver_to_gold
WHERE isfinite(throttle_pct) AND isfinite(steer) AND isfinite(brake_pct)
    AND isfinite(lap_distance_m)
