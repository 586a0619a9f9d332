-- One row per survey person and weight column.
UNPIVOT (SELECT DISTINCT serialno, sporder, COLUMNS('^pwgtp') FROM acs_person)
ON COLUMNS('^pwgtp') INTO NAME weight_name VALUE w
