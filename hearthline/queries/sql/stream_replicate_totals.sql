-- uses: survey_weights
WITH totals AS (
    SELECT st, left(serialno, 4) AS survey_year, weight_name, count(*) AS n, sum(w)::BIGINT AS total
    FROM (SELECT DISTINCT serialno, sporder, st FROM acs_person) JOIN survey_weights USING (serialno, sporder)
    WHERE contains(serialno, 'HU')
    GROUP BY ALL
)
SELECT st, survey_year, main.n AS n_persons, main.total AS population,
       sqrt(4 / 80 * sum((other.total - main.total) ** 2)) AS std_error
FROM totals main JOIN totals other USING (st, survey_year)
WHERE main.weight_name = 'pwgtp'
GROUP BY ALL
