-- needs: history_cells
SELECT table_name, column_name,
    count(is_cell) AS row_count,
    count(is_cell) - count(present) AS missing_count,
    count(DISTINCT present) AS distinct_count,
    min(present) AS min_value,
    max(present) AS max_value,
    max(length(present))::INTEGER AS max_length
FROM history_cells
GROUP BY ALL
