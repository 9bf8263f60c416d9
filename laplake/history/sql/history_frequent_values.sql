-- needs: history_cells
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell))::INTEGER
        AS place,
    cell AS value_text,
    count(*) AS value_count
FROM history_cells
WHERE cell IS NOT NULL
GROUP BY table_name, column_name, cell
QUALIFY place <= 5
