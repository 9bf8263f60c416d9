-- needs: history_cells
SELECT table_name, column_name,
    regexp_replace(regexp_replace(cell, '[0-9]+', '9', 'g'), '([A-Za-z]|[^\x00-\x7F])+', 'A', 'g')
        AS shape,
    count(*) AS value_count,
    min(cell) AS example
FROM history_cells
WHERE is_text AND cell IS NOT NULL
GROUP BY ALL
