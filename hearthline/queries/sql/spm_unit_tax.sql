-- uses: members, scenarios, upsert_scenario_results
WITH shares AS (
    SELECT spm_id, taxid, kept, count(*) AS n FROM members GROUP BY ALL
), under_scenarios AS (
    SELECT *, unnest((SELECT list(scenario) FROM scenarios)) AS scenario FROM shares
)
SELECT scenario, spm_id, sum(n)::BIGINT AS n_members, count(*) FILTER (kept) AS n_tax_units,
       sum(if(kept AND combined IS NOT NULL, 0, n))::BIGINT AS n_unmatched,
       (sum(combined::DECIMAL(18, 2)) FILTER (kept))::DECIMAL(18, 2)::DOUBLE AS tax
FROM under_scenarios LEFT JOIN upsert_scenario_results USING (scenario, taxid)
GROUP BY scenario, spm_id
