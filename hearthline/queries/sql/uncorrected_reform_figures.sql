-- uses: outcomes, upsert_scenario_results
WITH taxes AS (
    SELECT scenario, spm_id,
           if(bool_and(kept AND combined IS NOT NULL), sum(DISTINCT combined::DECIMAL(18, 2)), 0) AS old_tax
    FROM outcomes LEFT JOIN upsert_scenario_results USING (scenario, taxid)
    GROUP BY ALL
), persons AS (
    SELECT *, before_tax - old_tax AS old_resources,
           count(*) OVER unit * sum(wt) OVER unit AS multiplier
    FROM outcomes JOIN taxes USING (scenario, spm_id)
    WHERE puma BETWEEN 4203201 AND 4203211
    WINDOW unit AS (PARTITION BY scenario, spm_id)
)
SELECT scenario, count(*) AS n_persons, count(*) FILTER (old_resources < threshold) AS n_poor,
       count(*) FILTER (old_resources <> resources) AS n_differing,
       if(count(threshold) = count(*), sum(threshold - old_resources), NULL)::DOUBLE AS net_gap,
       coalesce(sum(threshold - old_resources), 0)::DOUBLE AS net_gap_known,
       sum(multiplier * old_resources) AS total_resources
FROM persons
GROUP BY scenario
