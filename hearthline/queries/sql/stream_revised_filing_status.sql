-- uses: revised_survey
WITH acs_person AS (SELECT * EXCLUDE (revision_id) FROM revised_survey)
FROM ({{filing_status_summary}})
