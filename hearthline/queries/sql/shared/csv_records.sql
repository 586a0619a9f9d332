-- Each data line's status, and its cells by lower-case column name.
-- uses: csv_cells
WITH described AS (
    SELECT *, lower(column_name) AS name,
           regexp_full_match(name, 'serialno|sporder|st|agep|mar|dis|deye|pwgtp([1-9]|[1-7][0-9]|80)?') AS needed,
           name IN ('pincp', 'wagp', 'semp', 'intp', 'ssp', 'retp', 'ssip', 'pap') AS is_long,
           (needed AND name <> 'serialno') OR name IN ('marhw', 'sch', 'schl', 'wkhp') AS is_int,
           if(regexp_full_match(cell, '[+-]?[0-9]+'), cell, NULL) AS digits
    FROM csv_cells
)
SELECT file_name, line_no, map(list(name), list(cell)) AS cells,
       CASE WHEN NOT bool_and(complete) THEN 'bad_field_count'
            WHEN bool_or(cell IS NOT NULL AND ((is_long AND try_cast(digits AS BIGINT) IS NULL)
                                               OR (is_int AND try_cast(digits AS INT) IS NULL))) THEN 'bad_number'
            WHEN count(cell) FILTER (needed) < 88 THEN 'missing_value'
            ELSE 'ok' END AS status,
       list(try_cast(cell AS BIGINT) ORDER BY name) FILTER (needed AND name LIKE 'pwgtp_%') AS replicates
FROM described
GROUP BY file_name, line_no
