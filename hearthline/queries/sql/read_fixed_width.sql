-- uses: fixed_width_fields
WITH gathered AS (
    SELECT line_id, map(list(var_name), list(digits)) AS field, max(decimals) FILTER (var_name = 'PERWT') AS decimals
    FROM fixed_width_fields
    GROUP BY line_id
), typed AS (
    SELECT line_id, extract_name,
           try_cast(field['SERIAL'] AS BIGINT) AS serial, try_cast(field['PERNUM'] AS INT) AS pernum,
           if(regexp_full_match(field['CBSERIAL'], '[0-9]{13}'), field['CBSERIAL'], NULL) AS cbserial,
           try_cast(field['FAMUNIT'] AS INT) AS famunit, try_cast(field['SUBFAM'] AS INT) AS subfam,
           try_cast(field['RELATE'] AS INT) AS relate, try_cast(field['SPLOC'] AS INT) AS sploc,
           try_cast(field['MOMLOC'] AS INT) AS momloc, try_cast(field['POPLOC'] AS INT) AS poploc,
           try_cast(field['FAMSIZE'] AS INT) AS famsize, field['PERWT']::DOUBLE / 10 ** decimals AS perwt,
           try_cast(field['INCTOT'] AS BIGINT) AS inctot
    FROM ipums_line LEFT JOIN gathered USING (line_id)
)
SELECT line_id,
       CASE WHEN extract_name NOT IN (SELECT extract_name FROM codebook) THEN 'no_codebook'
            WHEN serial BETWEEN 1 AND 9999999999999 AND perwt > 0 AND pernum BETWEEN 1 AND 99
                 AND famunit BETWEEN 0 AND 99 AND subfam BETWEEN 0 AND 99 AND cbserial IS NOT NULL
                 AND list_count([relate, sploc, momloc, poploc, famsize]) = 5 THEN 'ok'
            ELSE 'bad_field' END AS status,
       * EXCLUDE (line_id, extract_name)
FROM typed
