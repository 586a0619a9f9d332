-- uses: survey_weights
WITH running AS (
    SELECT st, weight_name, pincp,
           sum(w) OVER (PARTITION BY st, weight_name ORDER BY pincp) AS weight_upto,
           sum(w) OVER (PARTITION BY st, weight_name) AS total
    FROM (SELECT DISTINCT serialno, sporder, st, pincp FROM acs_person) JOIN survey_weights USING (serialno, sporder)
    WHERE pincp IS NOT NULL
), medians AS (
    SELECT st, weight_name, count(*) AS n, min(pincp) FILTER (total > 0 AND 2 * weight_upto >= total) AS middle
    FROM running
    GROUP BY ALL
)
SELECT st, main.n AS n_persons, main.middle AS median_income,
       if(count(other.middle) = 80, sqrt(4 / 80 * sum((other.middle - main.middle) ** 2)), NULL) AS std_error
FROM medians main JOIN medians other USING (st)
WHERE main.weight_name = 'pwgtp' AND other.weight_name <> 'pwgtp'
GROUP BY st, main.n, main.middle
