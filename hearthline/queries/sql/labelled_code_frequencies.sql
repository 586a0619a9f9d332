-- uses: fixed_width_fields, read_codebook, read_fixed_width, codebook_labels
WITH codes AS (
    SELECT extract_name, var_name, try_cast(digits AS BIGINT) AS code, perwt
    FROM fixed_width_fields JOIN read_codebook USING (extract_name, var_name) JOIN read_fixed_width USING (line_id)
    WHERE n_labels > 0 AND code IS NOT NULL
)
SELECT extract_name, var_name, code, label AS code_label, count(*) AS n_lines, coalesce(sum(perwt), 0) AS population
FROM codes LEFT JOIN codebook_labels USING (extract_name, var_name, code)
GROUP BY ALL
