-- uses: roles
SELECT taxid, count(*) AS unit_size,
       count(*) FILTER (payer_id IN ('Payer', 'Claimed Dependent')) AS n_heads,
       count(*) FILTER (payer_id = 'Spouse') AS n_spouses,
       CASE WHEN bool_or(payer_id IS NULL) THEN 'missing_role'
            WHEN n_spouses > 1 THEN 'multiple_spouses'
            WHEN bool_and(payer_id = 'Non-Payer') THEN 'all_dependents'
            WHEN n_heads <> 1 THEN 'no_single_head'
            ELSE 'kept' END AS status
FROM roles
GROUP BY taxid
