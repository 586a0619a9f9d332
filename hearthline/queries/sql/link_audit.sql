-- uses: source_records
WITH outcomes AS (
    SELECT source_table, survey_year, 'repeat' AS outcome, n_copies - 1 AS n FROM source_records WHERE n_copies > 1
    UNION ALL
    SELECT source_table, survey_year,
           CASE WHEN NOT eligible THEN 'not_housing_unit'
                WHEN CASE source_table WHEN 'acs_person' THEN n_acs WHEN 'spm_person' THEN n_spm ELSE n_ipums END > 1
                THEN 'ambiguous'
                WHEN n_acs = 1 AND n_ipums = 1 AND n_spm = 1 THEN 'linked'
                ELSE 'unmatched' END,
           1
    FROM source_records
)
SELECT source_table, survey_year, outcome, sum(n)::BIGINT AS n_rows
FROM outcomes
GROUP BY ALL
