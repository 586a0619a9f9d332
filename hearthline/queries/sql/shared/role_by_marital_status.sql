-- The true figures of every cell and total of the table that is released with its small cells hidden.
-- uses: roles
SELECT coalesce(state, 'all') AS state, coalesce(role, 'all') AS role, coalesce(marital, 'all') AS marital,
       count(*) AS n_persons, sum(perwt) AS population
FROM (SELECT st::VARCHAR AS state, coalesce(payer_id, 'NA') AS role, mar::VARCHAR AS marital, perwt FROM roles)
GROUP BY CUBE (state, role, marital)
HAVING n_persons > 0
