-- uses: outcomes
WITH units AS (
    SELECT scenario, st, spm_id, max(resources) AS resources, max(threshold) AS threshold, avg(wt) AS weight
    FROM outcomes
    GROUP BY ALL
), gains AS (
    SELECT reform.scenario, st, base.weight, base.resources < base.threshold AS was_poor,
           reform.resources - base.resources AS gain,
           least(reform.resources, base.threshold) - base.resources AS gain_below_line
    FROM units base JOIN units reform USING (st, spm_id)
    WHERE base.scenario = 'baseline' AND reform.resources > base.resources
)
SELECT scenario, st, count(*) AS n_gaining_units, sum(weight * gain) AS total_gain,
       sum(if(was_poor, weight * gain, 0)) / total_gain AS share_to_poor,
       sum(if(was_poor, weight * gain_below_line, 0)) / total_gain AS share_closing_gap
FROM gains
GROUP BY scenario, st
