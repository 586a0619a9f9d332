-- uses: members
SELECT taxid, kept, serial, pernum, payer_id, dependent_rule,
       (row_number() OVER (PARTITION BY taxid ORDER BY dependent_flag2, pernum))::INT AS member_no,
       count(*) OVER (PARTITION BY taxid) AS unit_size,
       (sum(income) OVER (PARTITION BY taxid))::BIGINT AS unit_income,
       income / nullif(sum(income) OVER (PARTITION BY taxid), 0) AS income_share
FROM (SELECT *, list_sum([0, wagp, semp, intp, ssp, retp, ssip, pap]) AS income FROM members)
