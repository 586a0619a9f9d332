-- uses: outcomes
WITH labelled AS (
    SELECT scenario, perwt, poor, deep,
           unnest(['all', 'state', 'year', 'age', 'race']) AS breakdown,
           unnest(['all', st::VARCHAR, survey_year, age_recode, coalesce(race_recode, 'Unknown')]) AS group_label
    FROM outcomes
)
SELECT scenario, breakdown, group_label, count(*) AS n_persons, sum(perwt) AS population,
       sum(if(poor = 1, perwt, 0)) / population AS poverty_rate,
       sum(if(deep = 1, perwt, 0)) / population AS deep_rate,
       sum(if(poor IS NULL, perwt, 0)) / population AS unknown_rate
FROM labelled
GROUP BY scenario, breakdown, group_label
