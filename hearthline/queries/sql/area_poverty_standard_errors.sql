-- uses: outcomes, survey_weights
WITH rates AS (
    SELECT puma, weight_name, count(*) AS n, sum(if(poor = 1, w, 0)) / nullif(sum(w), 0) AS rate
    FROM outcomes JOIN survey_weights USING (serialno, sporder)
    WHERE scenario = 'baseline'
    GROUP BY ALL
)
SELECT puma, main.n AS n_persons, main.rate AS poverty_rate,
       if(count(other.rate) = 80, sqrt(4 / 80 * sum((other.rate - main.rate) ** 2)), NULL) AS std_error,
       1.645 * std_error AS margin_90
FROM rates main JOIN rates other USING (puma)
WHERE main.weight_name = 'pwgtp' AND other.weight_name <> 'pwgtp'
GROUP BY puma, main.n, main.rate
