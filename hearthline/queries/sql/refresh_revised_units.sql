-- uses: revised_survey
WITH old_units AS (
    FROM ({{build_calculator_input}})
), new_units AS (
    WITH acs_person AS (SELECT * EXCLUDE (revision_id) FROM revised_survey)
    FROM ({{build_calculator_input}})
), unchanged AS (
    SELECT * EXCLUDE (recid) FROM old_units INTERSECT SELECT * EXCLUDE (recid) FROM new_units
)
SELECT taxid,
       coalesce(o.recid, (SELECT count(*) FROM old_units)
                         + row_number() OVER (PARTITION BY o.recid IS NULL ORDER BY taxid)) AS recid,
       CASE WHEN o.recid IS NULL THEN 'added' WHEN n.recid IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.agi AS old_agi, n.agi AS new_agi, o.mars AS old_mars, n.mars AS new_mars,
       o.unit_size AS old_size, n.unit_size AS new_size
FROM old_units o FULL JOIN new_units n USING (taxid)
WHERE taxid NOT IN (SELECT taxid FROM unchanged)
