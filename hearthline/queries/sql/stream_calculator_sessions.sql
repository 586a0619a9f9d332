WITH runs AS (
    SELECT DISTINCT *, received_at > computed_at + INTERVAL 24 HOUR AS too_late FROM scenario_result
), marked AS (
    SELECT *, coalesce(computed_at > lag(computed_at) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM runs
    WINDOW in_time AS (PARTITION BY scenario, st, too_late ORDER BY computed_at)
), numbered AS (
    SELECT *, if(too_late, 0, count(*) FILTER (opens) OVER in_time)::INT AS session_no
    FROM marked
    WINDOW in_time AS (PARTITION BY scenario, st, too_late ORDER BY computed_at)
)
SELECT scenario, st, session_no, min(computed_at) AS first_run, max(computed_at) AS last_run, count(*) AS n_runs,
       count(*) FILTER (combined IS NULL) AS n_failed
FROM numbered
GROUP BY ALL
