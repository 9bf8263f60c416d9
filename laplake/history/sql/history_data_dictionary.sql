-- needs: history_cells
SELECT table_name, column_name, column_no,
    count(present) AS present_count,
    count(*) FILTER (is_integer) AS integer_count,
    count(*) FILTER (is_decimal) AS decimal_count,
    count(*) FILTER (is_date) AS date_count,
    CASE
        WHEN present_count = 0 THEN 'empty'
        WHEN integer_count * 100 >= present_count * 98 THEN 'integer'
        WHEN decimal_count * 100 >= present_count * 98 THEN 'decimal'
        WHEN date_count * 100 >= present_count * 98 THEN 'date'
        ELSE 'text'
    END AS inferred_type
FROM history_cells
WHERE is_text
GROUP BY table_name, column_name, column_no
