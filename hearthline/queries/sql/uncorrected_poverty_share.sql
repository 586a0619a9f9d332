-- uses: pretax, upsert_scenario_results
WITH persons AS (
    SELECT perwt, threshold,
           sum(coalesce(aftertax_income, 0)::DECIMAL(18, 2) + before_tax - cash_income
               + coalesce(spm_sttax, 0)::DECIMAL(18, 2)) OVER (PARTITION BY p.taxid) AS resources
    FROM pretax p LEFT JOIN upsert_scenario_results r ON r.taxid = p.taxid AND r.scenario = 'reform_b'
    WHERE kept
)
SELECT CASE WHEN threshold IS NULL THEN 'unknown' WHEN resources < threshold THEN 'poor' ELSE 'not_poor' END AS status,
       count(*) AS n_persons, sum(perwt) AS population, sum(perwt) / sum(sum(perwt)) OVER () AS share
FROM persons
GROUP BY status
