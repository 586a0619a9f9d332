-- Tries every rate.
-- uses: outcomes
WITH families AS (
    SELECT scenario, st, avg(wt) AS weight, (100 * (max(threshold) - max(resources)))::BIGINT AS shortfall,
           round(100 * coalesce(max(spm_totval), 0))::BIGINT AS cash
    FROM outcomes
    GROUP BY scenario, st, spm_id
), trials AS (
    SELECT scenario, st, rate, sum(weight * cash * rate) / 1e6 AS revenue,
           sum(weight * greatest(10000 * shortfall + cash * rate, 0)) / 1e6 AS cost,
           sum(if(10000 * shortfall + cash * rate > 0, weight, 0)) AS recipients
    FROM families, range(10001) AS rates(rate)
    GROUP BY ALL
), judged AS (
    SELECT *, if(revenue >= cost * (1 - 1e-13), rate, NULL) AS enough FROM trials
)
SELECT scenario, st, arg_min(cost, rate) AS gap, min(enough)::INT AS rate_bp, arg_min(revenue, enough) AS revenue,
       arg_min(cost, enough) AS cost, arg_min(recipients, enough) AS recipient_units
FROM judged
GROUP BY scenario, st
