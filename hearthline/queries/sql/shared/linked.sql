-- Persons whose link key names exactly one distinct row in each file, with the columns of all three.
WITH a AS (
    SELECT *, left(serialno, 4) AS survey_year, right(serialno, 7) AS household_no, sporder AS pernum
    FROM (SELECT DISTINCT * FROM acs_person WHERE contains(serialno, 'HU'))
    QUALIFY count(*) OVER (PARTITION BY survey_year, household_no, pernum) = 1
), i AS (
    SELECT *, left(cbserial, 4) AS survey_year, right(cbserial, 7) AS household_no
    FROM (SELECT DISTINCT * FROM ipums_person)
    QUALIFY count(*) OVER (PARTITION BY survey_year, household_no, pernum) = 1
), s AS (
    SELECT *, left(serialno, 4) AS survey_year, right(serialno, 7) AS household_no, sporder AS pernum
    FROM (SELECT DISTINCT * FROM spm_person WHERE contains(serialno, 'HU'))
    QUALIFY count(*) OVER (PARTITION BY survey_year, household_no, pernum) = 1
)
SELECT i.*,
       a.* EXCLUDE (survey_year, household_no, pernum, st),
       s.* EXCLUDE (survey_year, household_no, pernum, serialno, sporder)
FROM i
JOIN a ON (a.survey_year, a.household_no, a.pernum) = (i.survey_year, i.household_no, i.pernum)
JOIN s ON (s.survey_year, s.household_no, s.pernum) = (i.survey_year, i.household_no, i.pernum)
