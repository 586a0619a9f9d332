-- uses: outcomes, survey_weights
WITH rates AS (
    SELECT scenario, age_recode, coalesce(race_recode, 'Unknown') AS race_recode, weight_name, count(*) AS n,
           sum(if(poor = 1, w, 0)) / nullif(sum(w), 0) AS rate
    FROM outcomes JOIN survey_weights USING (serialno, sporder)
    GROUP BY ALL
)
SELECT scenario, age_recode, race_recode, main.n AS n_persons, main.rate AS poverty_rate,
       if(count(other.rate) = 80, sqrt(4 / 80 * sum((other.rate - main.rate) ** 2)), NULL) AS std_error,
       1.645 * std_error AS margin_90
FROM rates main JOIN rates other USING (scenario, age_recode, race_recode)
WHERE main.weight_name = 'pwgtp' AND other.weight_name <> 'pwgtp'
GROUP BY scenario, age_recode, race_recode, main.n, main.rate
