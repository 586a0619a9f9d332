-- Tries 0 and every payment at which some child of the state leaves poverty.
WITH children AS (
    SELECT st, wt::DECIMAL(28, 9) AS wt,
           spm_povthreshold::DECIMAL(18, 2) - spm_resources::DECIMAL(18, 2) AS shortfall,
           count(*) OVER (PARTITION BY st, spm_id) AS n
    FROM (SELECT DISTINCT * FROM spm_person)
    WHERE age < 18 AND spm_resources IS NOT NULL AND spm_povthreshold IS NOT NULL
), trials AS (
    SELECT st, sum(if(shortfall > 0, wt, 0)) AS poor_before, payment,
           sum(if(shortfall > payment * n, wt, 0)) AS poor_after, payment * sum(wt) AS cost
    FROM (SELECT DISTINCT st, unnest([0, greatest(ceil(shortfall / n), 0)])::BIGINT AS payment FROM children)
    JOIN children USING (st)
    GROUP BY st, payment
)
SELECT st, poor_before::DOUBLE AS poor_before, payment, poor_after::DOUBLE AS poor_after, cost::DOUBLE AS cost
FROM trials
WHERE 2 * trials.poor_after <= trials.poor_before
QUALIFY payment = min(payment) OVER (PARTITION BY st)
