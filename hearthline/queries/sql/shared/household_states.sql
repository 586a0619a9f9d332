-- The one state of each household, and its number of distinct rows in the three person files.
SELECT left(id, 4) AS survey_year, right(id, 7) AS household_no, count(*) AS n_rows,
       coalesce(min(st) FILTER (file = 'poverty'), min(st), 0) AS home
FROM (
    SELECT 'poverty' AS file, serialno AS id, st, sporder, NULL AS serial FROM spm_person
    UNION SELECT 'survey', serialno, st, sporder, NULL FROM acs_person
    UNION SELECT 'relationships', cbserial, NULL, pernum, serial FROM ipums_person
)
GROUP BY ALL
