WITH receipts AS (
    UNPIVOT (
        SELECT DISTINCT serialno, sporder, st, pwgtp, pincp, wagp, semp, intp, ssp, retp, ssip, pap FROM acs_person
    )
    ON pincp, wagp, semp, intp, ssp, retp, ssip, pap INTO NAME income_source VALUE amount
), running AS (
    SELECT *, sum(pwgtp) OVER (PARTITION BY st, income_source ORDER BY amount) AS weight_upto,
           sum(pwgtp) OVER (PARTITION BY st, income_source) AS total
    FROM receipts
    WHERE amount <> 0
)
SELECT st, income_source, pct, count(*) AS n_recipients, min(amount) FILTER (100 * weight_upto >= pct * total) AS amount
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS pct FROM running)
GROUP BY st, income_source, pct
