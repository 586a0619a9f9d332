-- uses: tax_unit_records
SELECT row_number() OVER (ORDER BY taxid) AS recid, coalesce(COLUMNS(*), 0)
FROM tax_unit_records
