-- uses: tax_changes, tax_unit_records
WITH weighted AS (
    SELECT taxid, agi, (wt_p::DECIMAL(24, 9) * 1000000000)::HUGEINT AS w FROM tax_unit_records
), ranked AS (
    SELECT taxid, agi,
           1 + (10 * coalesce(sum(w) OVER (ORDER BY agi RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                // sum(w) OVER ())::INT AS decile
    FROM weighted
)
SELECT scenario, decile, count(*) AS n_units, min(agi) AS min_agi, max(agi) AS max_agi,
       sum(perwt * (reform_tax - base_tax)) / sum(perwt) AS mean_change,
       sum(if(reform_tax < base_tax, perwt, 0)) / sum(perwt) AS winner_share,
       sum(if(reform_tax > base_tax, perwt, 0)) / sum(perwt) AS loser_share
FROM tax_changes JOIN ranked USING (taxid)
GROUP BY scenario, decile
