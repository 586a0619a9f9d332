-- uses: pretax, upsert_scenario_results
WITH incomes AS (
    SELECT spm_id, sum(aftertax_income::DECIMAL(18, 2)) AS income
    FROM (SELECT DISTINCT spm_id, taxid FROM pretax WHERE kept) JOIN upsert_scenario_results USING (taxid)
    WHERE scenario = 'reform_b'
    GROUP BY spm_id
), persons AS (
    SELECT perwt, threshold,
           coalesce(income, 0) + before_tax - cash_income + coalesce(spm_sttax, 0)::DECIMAL(18, 2) AS resources
    FROM pretax LEFT JOIN incomes USING (spm_id)
    WHERE kept
)
SELECT CASE WHEN threshold IS NULL THEN 'unknown' WHEN resources < threshold THEN 'poor' ELSE 'not_poor' END AS status,
       count(*) AS n_persons, sum(perwt) AS population, sum(perwt) / sum(sum(perwt)) OVER () AS share
FROM persons
GROUP BY status
