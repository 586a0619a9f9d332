-- uses: outcomes
WITH ratios AS (
    SELECT scenario, st, perwt::DECIMAL(28, 9) AS w, greatest(resources, 0)::DOUBLE / spm_povthreshold AS x
    FROM outcomes
    WHERE spm_povthreshold > 0
), running AS (
    SELECT *, sum(w) OVER upto AS weight_upto, sum(w * x) OVER upto AS mass_upto,
           sum(w) OVER (PARTITION BY scenario, st) AS total
    FROM ratios
    WINDOW upto AS (PARTITION BY scenario, st ORDER BY x)
)
SELECT scenario, st, count(*) AS n_persons,
       round(sum(w * (x * weight_upto - mass_upto)) / nullif(sum(w) * sum(w * x), 0), 9) AS gini,
       min(x) FILTER (10 * weight_upto >= total) AS p10,
       min(x) FILTER (10 * weight_upto >= 5 * total) AS p50,
       min(x) FILTER (10 * weight_upto >= 9 * total) AS p90
FROM running
GROUP BY scenario, st
