-- uses: reform_outcomes, survey_weights
WITH changes AS (
    SELECT scenario, st, weight_name,
           sum(w * (coalesce(poor, 0) - coalesce(base_poor, 0))) / nullif(sum(w), 0) AS change
    FROM reform_outcomes JOIN survey_weights USING (serialno, sporder)
    GROUP BY ALL
)
SELECT scenario, st, main.change AS rate_change,
       if(count(other.change) = 80, sqrt(4 / 80 * sum((other.change - main.change) ** 2)), NULL) AS std_error,
       abs(main.change) > 1.645 * std_error AS significant
FROM changes main JOIN changes other USING (scenario, st)
WHERE main.weight_name = 'pwgtp' AND other.weight_name <> 'pwgtp'
GROUP BY scenario, st, main.change
