-- uses: members
SELECT st, income_source,
       coalesce(sum(amount), 0)::BIGINT AS person_total,
       coalesce(sum(amount) FILTER (kept), 0)::BIGINT AS kept_total,
       coalesce(sum(amount) FILTER (NOT kept), 0)::BIGINT AS rejected_total,
       coalesce(sum(amount * perwt) FILTER (NOT kept), 0) AS weighted_rejected
FROM (
    SELECT st, kept, perwt, unnest(['wagp', 'semp', 'intp', 'ssp', 'retp', 'ssip', 'pap']) AS income_source,
           unnest([wagp, semp, intp, ssp, retp, ssip, pap]) AS amount
    FROM members
)
GROUP BY ALL
