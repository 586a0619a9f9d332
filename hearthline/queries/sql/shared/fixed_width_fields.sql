-- The readable fields of each fixed-width line.
-- uses: codebook_variables
SELECT line_id, extract_name, var_name, decimals, trim(substr(line_text, start_pos, width), ' ') AS digits
FROM ipums_line JOIN codebook_variables USING (extract_name)
WHERE length(line_text) >= start_pos + width - 1 AND regexp_full_match(digits, '-?[0-9]+')
