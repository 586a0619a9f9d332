-- uses: codebook_variables, codebook_labels
SELECT extract_name, var_name, start_pos, width, decimals, max(label) FILTER (code IS NULL) AS title,
       count(code)::INT AS n_labels, string_agg(code || '=' || label, '|' ORDER BY code) AS value_labels
FROM codebook_variables LEFT JOIN codebook_labels USING (extract_name, var_name)
GROUP BY ALL
