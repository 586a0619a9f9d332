-- uses: linked
WITH bins AS (
    SELECT min(age) AS lowest, max(age) - min(age) AS span, sum(perwt) AS total_population,
           unnest(generate_series(1, if(span = 0, 1, 30)))::INT AS bin
    FROM linked
    HAVING count(*) > 0
), persons AS (
    SELECT perwt, min(age) OVER () AS lowest, max(age) OVER () - lowest AS span,
           if(span = 0, 1, least(1 + 30 * (age - lowest) // span, 30)) AS bin
    FROM linked
)
SELECT bin, bins.lowest + (bin - 1) * bins.span / 30 AS lo, bins.lowest + bin * bins.span / 30 AS hi,
       count(perwt) AS n_persons, coalesce(sum(perwt), 0) AS population, total_population
FROM bins LEFT JOIN persons USING (bin)
GROUP BY ALL
