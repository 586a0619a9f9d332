-- Kept units with a known tax under both a reform and the baseline.
-- uses: heads, upsert_scenario_results
SELECT reform.scenario, taxid, heads.st, perwt,
       base.combined::DECIMAL(18, 2) AS base_tax,
       reform.combined::DECIMAL(18, 2) AS reform_tax
FROM heads
JOIN upsert_scenario_results base USING (taxid)
JOIN upsert_scenario_results reform USING (taxid)
WHERE base.scenario = 'baseline' AND reform.scenario <> 'baseline'
  AND base.combined IS NOT NULL AND reform.combined IS NOT NULL
