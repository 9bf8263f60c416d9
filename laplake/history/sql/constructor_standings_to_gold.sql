-- needs: current_results
WITH numbered AS (
    SELECT DISTINCT race_id, season_id,
        TRY_CAST(regexp_extract(round_no, '^ *(-?[0-9]{1,9}) *$', 1) AS INTEGER) AS round_no
    FROM races
), totals AS (
    SELECT rounds.season_id, rounds.round_no, constructor_id,
        coalesce(sum(points) FILTER (numbered.round_no = rounds.round_no), 0) AS in_round,
        coalesce(sum(points), 0) AS in_season,
        count(*) FILTER (finish_position = 1) AS season_wins
    FROM current_results
    JOIN numbered USING (race_id)
    JOIN (SELECT DISTINCT season_id, round_no FROM numbered) rounds
        ON rounds.season_id = numbered.season_id AND rounds.round_no >= numbered.round_no
    WHERE constructor_id IS NOT NULL
    GROUP BY ALL
)
SELECT season_id, round_no, constructor_id,
    nullif(nullif(trim(constructor_name, ' '), ''), '\N') AS constructor_name,
    in_round::DOUBLE AS round_points, in_season::DOUBLE AS season_points, season_wins,
    (rank() OVER (PARTITION BY season_id, round_no
        ORDER BY in_season DESC, season_wins DESC))::INTEGER AS standing
FROM totals
LEFT JOIN (SELECT DISTINCT constructor_id, constructor_name FROM constructors)
    USING (constructor_id)
