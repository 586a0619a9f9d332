-- uses: outcomes
WITH bands AS (
    SELECT scenario, age_recode,
           CASE WHEN resources < 0.5 * threshold THEN 0 WHEN resources < threshold THEN 50
                WHEN resources < 1.5 * threshold THEN 100 WHEN resources < 2 * threshold THEN 150
                WHEN resources < 4 * threshold THEN 200 ELSE 400 END AS from_percent,
           count(*) AS n_persons, sum(perwt) AS population
    FROM outcomes
    WHERE threshold > 0
    GROUP BY ALL
)
SELECT *, population / sum(population) OVER (PARTITION BY scenario, age_recode) AS share
FROM bands
