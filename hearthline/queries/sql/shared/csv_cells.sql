-- One row per data line and header column.
-- uses: csv_fields
SELECT line.file_name, line.line_no, len(line.fields) = len(head.fields) AS complete, column_no,
       head.fields[column_no] AS column_name, nullif(nullif(line.fields[column_no], ''), 'NA') AS cell
FROM csv_fields line
JOIN csv_fields head ON head.file_name = line.file_name AND head.line_no = 1,
     unnest(generate_series(1, len(head.fields))) AS places(column_no)
WHERE line.line_no <> 1
