-- uses: reform_outcomes
WITH areas AS (
    SELECT scenario, st, puma, sum(perwt) AS children,
           sum(perwt * (coalesce(base_poor, 0) - coalesce(poor, 0))) AS net_lifted,
           sum(perwt * coalesce(base_poor, 0)) / children AS base_rate,
           sum(perwt * coalesce(poor, 0)) / children AS reform_rate
    FROM reform_outcomes
    WHERE age < 18
    GROUP BY scenario, st, puma
)
SELECT scenario, st, (row_number() OVER (PARTITION BY scenario, st ORDER BY net_lifted DESC, puma))::INT AS area_rank,
       * EXCLUDE (scenario, st)
FROM areas
WHERE net_lifted > 0
QUALIFY area_rank <= 3
