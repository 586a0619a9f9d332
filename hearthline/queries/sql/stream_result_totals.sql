WITH units AS (
    SELECT *, min(computed_at) OVER unit < computed_at AS rerun
    FROM (SELECT DISTINCT * FROM scenario_result)
    WINDOW unit AS (PARTITION BY scenario, serial, unit_code)
    QUALIFY computed_at = max(computed_at) OVER unit
)
SELECT scenario, st, count(*) AS n_units, count(*) FILTER (rerun) AS n_rerun, count(*) - count(combined) AS n_failed,
       coalesce(sum(combined::DECIMAL(18, 2)), 0)::DECIMAL(18, 2)::DOUBLE AS total_tax
FROM units
GROUP BY scenario, st
