-- uses: csv_fields, csv_cells
WITH header_columns AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM csv_fields
    WHERE line_no = 1
)
SELECT file_name, column_no::INT AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
            THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(cell) AS n_values, count(line_no) - count(cell) AS n_nulls
FROM header_columns LEFT JOIN (FROM csv_cells WHERE complete) USING (file_name, column_no, column_name)
GROUP BY file_name, column_no, column_name
