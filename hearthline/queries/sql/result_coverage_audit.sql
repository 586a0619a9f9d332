-- uses: screen_tax_units, scenarios, upsert_scenario_results
WITH expected AS (
    SELECT taxid, status, unnest((SELECT list(scenario) FROM scenarios)) AS scenario FROM screen_tax_units
), runs AS (
    SELECT scenario, serial * 100000 + unit_code AS taxid, count(DISTINCT computed_at) AS n
    FROM scenario_result
    GROUP BY ALL
)
SELECT scenario, taxid,
       CASE WHEN status IS NULL THEN 'unknown_unit'
            WHEN status <> 'kept' THEN if(n IS NULL, NULL, 'rejected_unit')
            WHEN n IS NULL THEN 'no_result'
            WHEN combined IS NULL OR aftertax_income IS NULL THEN 'null_amount' END AS problem,
       coalesce(n, 0) AS n_runs
FROM expected FULL JOIN (FROM upsert_scenario_results JOIN runs USING (scenario, taxid)) USING (scenario, taxid)
WHERE problem IS NOT NULL
