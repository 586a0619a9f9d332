-- The distinct records of the three person files, with how many of each file share their link key.
WITH records AS (
    SELECT source_table, household_id, left(source_id, 4) AS survey_year, right(source_id, 7) AS household_no, pernum,
           source_table = 'ipums_person' OR contains(source_id, 'HU') AS eligible, count(*) AS n_copies
    FROM (
        SELECT 'acs_person' AS source_table, serialno AS household_id, serialno AS source_id, sporder AS pernum
        FROM acs_person
        UNION ALL SELECT 'ipums_person', serial::VARCHAR, cbserial, pernum FROM ipums_person
        UNION ALL SELECT 'spm_person', serialno, serialno, sporder FROM spm_person
    )
    GROUP BY ALL
)
SELECT *,
       count(*) FILTER (eligible AND source_table = 'acs_person') OVER link AS n_acs,
       count(*) FILTER (eligible AND source_table = 'ipums_person') OVER link AS n_ipums,
       count(*) FILTER (eligible AND source_table = 'spm_person') OVER link AS n_spm
FROM records
WINDOW link AS (PARTITION BY survey_year, household_no, pernum)
