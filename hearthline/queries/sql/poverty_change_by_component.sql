-- uses: outcomes
WITH families AS (
    SELECT scenario, st, threshold, cash_income, sum(perwt) AS weight,
           [coalesce(amount, 0)::DECIMAL(18, 2) FOR amount IN [-tax, spm_snapsub, spm_caphousesub, spm_schlunch,
            spm_engval, spm_wicval, -spm_sttax, -spm_capwkccxpns, -spm_medxpns]] AS a
    FROM outcomes
    GROUP BY ALL
), rates AS MATERIALIZED (
    SELECT scenario, st, s,
           fsum(if(cash_income + (s & 1) * a[1] + (s >> 1 & 1) * a[2] + (s >> 2 & 1) * a[3] + (s >> 3 & 1) * a[4]
                   + (s >> 4 & 1) * a[5] + (s >> 5 & 1) * a[6] + (s >> 6 & 1) * a[7] + (s >> 7 & 1) * a[8]
                   + (s >> 8 & 1) * a[9] < threshold, weight, 0)) / fsum(weight) AS rate
    FROM families, (SELECT range::SMALLINT AS s FROM range(512))
    GROUP BY ALL
), components AS (
    SELECT 1 << unnest(range(9)) AS flag,
           unnest(['tax', 'spm_snapsub', 'spm_caphousesub', 'spm_schlunch', 'spm_engval', 'spm_wicval', 'spm_sttax',
                   'spm_capwkccxpns', 'spm_medxpns']) AS component
)
SELECT b.scenario, b.st, component, min_by(b.rate, b.s) AS cash_rate, max_by(a.rate, a.s) AS final_rate,
       round(fsum((a.rate - b.rate) * factorial(bit_count(b.s)) * factorial(8 - bit_count(b.s)) / factorial(9)), 12)
           AS contribution
FROM rates b JOIN components ON b.s & flag = 0
JOIN rates a ON a.scenario = b.scenario AND a.st = b.st AND a.s = b.s + flag
GROUP BY ALL
