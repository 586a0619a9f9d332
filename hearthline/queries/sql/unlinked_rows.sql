-- uses: source_records
WITH faults AS (
    SELECT *,
           CASE WHEN n_acs = 0 THEN 'missing from' WHEN n_acs > 1 THEN 'ambiguous in' END || ' acs_person' AS a,
           CASE WHEN n_ipums = 0 THEN 'missing from' WHEN n_ipums > 1 THEN 'ambiguous in' END || ' ipums_person' AS i,
           CASE WHEN n_spm = 0 THEN 'missing from' WHEN n_spm > 1 THEN 'ambiguous in' END || ' spm_person' AS s
    FROM source_records
)
SELECT source_table, household_id, survey_year, household_no, pernum,
       if(eligible, concat_ws('; ', a, i, s), 'not a housing unit') AS reason
FROM faults
WHERE reason <> ''
