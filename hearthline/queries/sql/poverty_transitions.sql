-- uses: reform_outcomes
SELECT scenario, age_recode,
       CASE WHEN threshold IS NULL THEN 'unknown' WHEN base_deep = 1 THEN 'deep' WHEN base_poor = 1 THEN 'poor'
            ELSE 'not_poor' END AS base_status,
       CASE WHEN threshold IS NULL THEN 'unknown' WHEN deep = 1 THEN 'deep' WHEN poor = 1 THEN 'poor'
            ELSE 'not_poor' END AS reform_status,
       count(*) AS n_persons, sum(perwt) AS population
FROM reform_outcomes
GROUP BY ALL
