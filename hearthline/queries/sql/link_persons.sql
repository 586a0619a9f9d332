-- uses: linked
SELECT serial, pernum, survey_year, serialno, st, puma, spm_id, age, mar, relate, pincp, perwt, wt, pwgtp
FROM linked
