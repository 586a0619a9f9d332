-- uses: compare_baseline_reform, linked, survey_weights
WITH shares AS (
    SELECT coalesce(race_recode, 'Unknown') AS race_recode, weight_name,
           sum(if(base_pov = 1, w, 0)) / nullif(sum(w), 0) AS share
    FROM compare_baseline_reform JOIN linked USING (serial, pernum) JOIN survey_weights USING (serialno, sporder)
    WHERE puma BETWEEN 4203201 AND 4203211 AND weight_name <> 'pwgtp'
    GROUP BY ALL
    HAVING max(base_pov) = 1
)
SELECT race_recode,
       if(count(share) = 80, quantile_cont(share, 0.025), NULL) AS ci_low,
       if(count(share) = 80, avg(share), NULL) AS est,
       if(count(share) = 80, quantile_cont(share, 0.975), NULL) AS ci_high
FROM shares
GROUP BY race_recode
