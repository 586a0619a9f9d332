-- uses: household_states, relationships_by_state
WITH units AS (
    WITH ipums_person AS (SELECT * EXCLUDE (home) FROM relationships_by_state)
    SELECT taxid, home, status = 'kept' AS kept, screened.unit_size, agi,
           row_number() OVER (PARTITION BY home, kept ORDER BY taxid) AS recid
    FROM ({{screen_tax_units}}) screened
    LEFT JOIN ({{build_calculator_input}}) USING (taxid)
    JOIN (SELECT DISTINCT serial, home FROM relationships_by_state) ON serial = taxid // 100000
), built AS (
    SELECT home, sum(unit_size) AS n_linked, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_rejected,
           sum(agi) AS total_agi, sum(recid * unit_size) FILTER (kept) AS recid_checksum
    FROM units GROUP BY home
), stored AS (
    SELECT home, count(*) AS n_households, sum(n_rows) AS n_rows FROM household_states GROUP BY home
)
SELECT st, coalesce(COLUMNS(* EXCLUDE (st)), 0)::BIGINT
FROM (
    SELECT home AS st, n_households, n_linked, n_rows - 3 * coalesce(n_linked, 0) AS n_unlinked, n_kept, n_rejected,
           total_agi, recid_checksum
    FROM stored LEFT JOIN built USING (home)
)
