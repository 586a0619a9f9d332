-- uses: outcomes
SELECT st, survey_year, count(*) AS n_persons,
       sum(perwt * (published < threshold)::INT) / sum(perwt) AS published_rate,
       sum(perwt * poor) / sum(perwt) AS recomputed_rate,
       sum(perwt * ((published < threshold)::INT = poor)::INT) / sum(perwt) AS agreement,
       sum(perwt * abs(resources - published)) / sum(perwt) AS mean_abs_difference
FROM outcomes
WHERE scenario = 'baseline' AND published IS NOT NULL AND threshold IS NOT NULL
GROUP BY st, survey_year
