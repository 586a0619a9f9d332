-- uses: roles
SELECT check_name, item, count(*) AS n
FROM (
    SELECT 'key_suffix' AS check_name, printf('%05d', provisional_taxid % 100000) AS item FROM roles
    UNION ALL SELECT 'subfam', subfam::VARCHAR FROM roles
    UNION ALL SELECT 'role_marital', coalesce(payer_id, 'NA') || '|' || mar FROM roles
    UNION ALL SELECT 'unmarried_spouse', relate::VARCHAR FROM roles WHERE payer_id = 'Spouse' AND mar BETWEEN 2 AND 5
    UNION ALL SELECT 'filers_per_unit', (count(*) FILTER (payer_id IS DISTINCT FROM 'Non-Payer'))::VARCHAR
              FROM roles GROUP BY taxid
    UNION ALL SELECT 'all_dependent_rule', coalesce(dependent_rule, 'NA') FROM roles WHERE dephh = 1
)
GROUP BY ALL
