-- uses: csv_persons, read_fixed_width
WITH acs_person AS (
    FROM (SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM csv_persons)
    QUALIFY count(*) OVER (PARTITION BY serialno, sporder) = 1
), ipums_person AS (
    FROM (SELECT DISTINCT * EXCLUDE (line_id, status, inctot) FROM read_fixed_width WHERE status = 'ok')
    QUALIFY count(*) OVER (PARTITION BY serial, pernum) = 1
), spm_person AS (
    FROM spm_new_wave
)
FROM ({{build_calculator_input}})
