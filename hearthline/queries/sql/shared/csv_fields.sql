-- Each header and data line of the raw CSV files, split into unquoted and trimmed fields.
SELECT line.file_name, line.line_no,
       [trim(if(trim(f) LIKE '"%', replace(trim(f)[2:-2], '""', '"'), f), ' ')
        FOR f IN regexp_extract_all(',' || line.line_text, ',( *"(?:[^"]|"")*" *|[^,]*)', 1)] AS fields
FROM acs_csv_line line JOIN acs_csv_line head ON head.file_name = line.file_name AND head.line_no = 1
WHERE line.line_no = 1 OR line.line_text NOT IN ('', head.line_text)
