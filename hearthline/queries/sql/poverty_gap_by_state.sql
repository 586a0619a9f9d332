-- uses: outcomes
WITH units AS (
    SELECT scenario, st, spm_id, max(resources) AS resources, max(threshold) AS threshold, avg(wt) AS weight
    FROM outcomes
    GROUP BY ALL
)
SELECT scenario, st, count(*) AS n_spm_units,
       sum(if(resources < threshold, weight, 0)) AS poor_units,
       sum(if(resources < threshold, weight * (threshold - resources), 0)) AS gap,
       gap / nullif(poor_units, 0) AS mean_gap,
       sum(weight * resources) AS total_resources
FROM units
GROUP BY scenario, st
