-- uses: members
WITH sums AS (
    SELECT taxid,
           coalesce(sum(wagp), 0) AS e00200, coalesce(sum(semp), 0) AS e00900, coalesce(sum(intp), 0) AS e00300,
           coalesce(sum(ssp), 0) AS e02400, coalesce(sum(retp), 0) AS e01500, coalesce(sum(ssip), 0) AS ssi_ben,
           coalesce(sum(pap), 0) AS tanf_ben,
           coalesce(sum(wagp) FILTER (payer_id <> 'Non-Payer'), 0) AS e00200_working,
           coalesce(sum(semp) FILTER (payer_id <> 'Non-Payer'), 0) AS e00900_working,
           e00200 + e00900 + e00300 + e02400 + e01500 + ssi_ben + tanf_ben AS agi,
           agi - e00200 - e00900 + e00200_working + e00900_working AS agi_working,
           coalesce(sum(wagp) FILTER (payer_id <> 'Spouse'), 0) AS e00200p,
           coalesce(sum(semp) FILTER (payer_id <> 'Spouse'), 0) AS e00900p
    FROM members
    WHERE kept
    GROUP BY taxid
)
SELECT COLUMNS(*)::BIGINT FROM sums
