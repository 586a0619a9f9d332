-- uses: placed
SELECT breakdown, level, count(*) AS n_persons, sum(perwt) AS population
FROM (
    SELECT perwt, unnest(['famsize', 'subfam', 'all']) AS breakdown, unnest([famsize, subfam, 0]) AS level
    FROM placed
    WHERE sploc = 0 AND famsize <> 1
)
GROUP BY ALL
