-- Every member under every scenario.
-- uses: pretax, spm_unit_tax
SELECT pretax.*, scenario, tax,
       before_tax - coalesce(tax, 0)::DECIMAL(18, 2) AS resources,
       (resources < threshold)::INT AS poor,
       (2 * resources < threshold)::INT AS deep
FROM pretax JOIN spm_unit_tax USING (spm_id)
