WITH state_rows AS (
    FROM spm_person WHERE st = 42
)
FROM (
    WITH spm_person AS (FROM state_rows)
    FROM ({{study_rates}})
)
