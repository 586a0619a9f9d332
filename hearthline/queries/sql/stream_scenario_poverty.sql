-- uses: outcomes
SELECT scenario, st, count(*) AS n_persons, count(*) FILTER (poor = 1) AS n_poor,
       sum(if(poor = 1, perwt, 0)) / sum(perwt) AS poverty_rate, sum(if(deep = 1, perwt, 0)) / sum(perwt) AS deep_rate
FROM outcomes
GROUP BY scenario, st
