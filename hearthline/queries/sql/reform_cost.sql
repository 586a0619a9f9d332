-- uses: tax_changes, unit_composition
SELECT scenario, coalesce(st::VARCHAR, 'all') AS state, coalesce(mars::VARCHAR, 'all') AS filing_status,
       count(*) AS n_units, sum(perwt * base_tax) AS base_revenue, sum(perwt * reform_tax) AS reform_revenue,
       sum(perwt * (base_tax - reform_tax)) AS cost
FROM tax_changes JOIN unit_composition USING (taxid)
GROUP BY scenario, CUBE (st, mars)
