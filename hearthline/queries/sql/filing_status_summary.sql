-- uses: tax_unit_records, heads
SELECT st, mars, count(*) AS n_units, sum(unit_size)::BIGINT AS n_persons, sum(perwt) AS weighted_units,
       sum(agi)::BIGINT AS total_agi, sum(agi * perwt) / sum(perwt) AS mean_agi
FROM tax_unit_records JOIN heads USING (taxid)
GROUP BY st, mars
