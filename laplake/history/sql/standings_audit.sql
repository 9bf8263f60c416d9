-- needs: current_results
WITH placed AS (
    SELECT race_id, season_id, TRY_CAST(round_no AS INTEGER) AS round_no
    FROM races
    WHERE season_id IS NOT NULL AND regexp_full_match(round_no, ' *-?[0-9]{1,9} *')
), checked AS (
    SELECT DISTINCT standing_id, season_id, round_no, driver_id,
        TRY_CAST(regexp_extract(points, '^ *(-?[0-9]{1,9}(\.[0-9]{1,9})?) *$', 1) AS DECIMAL(18, 9))
            AS published
    FROM driver_standings JOIN placed USING (race_id)
    WHERE driver_id IS NOT NULL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(points), 0)
        FROM current_results result JOIN placed USING (race_id)
        WHERE result.driver_id = checked.driver_id AND placed.season_id = checked.season_id
            AND placed.round_no <= checked.round_no
    ) AS expected
    FROM checked
)
SELECT standing_id, season_id, round_no, driver_id, published::DOUBLE AS published_points,
    expected::DOUBLE AS expected_points
FROM compared
WHERE published IS DISTINCT FROM expected
