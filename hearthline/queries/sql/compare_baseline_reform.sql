-- uses: pretax, spm_unit_tax
WITH taxed AS (
    SELECT p.*, b.tax AS base_hh_tax, r.tax AS reform_hh_tax,
           before_tax - coalesce(b.tax, 0)::DECIMAL(18, 2) AS base,
           before_tax - coalesce(r.tax, 0)::DECIMAL(18, 2) AS reform,
           base - 0.03 * cash_income AS locally_taxed
    FROM pretax p
    LEFT JOIN spm_unit_tax b ON b.spm_id = p.spm_id AND b.scenario = 'baseline'
    LEFT JOIN spm_unit_tax r ON r.spm_id = p.spm_id AND r.scenario = 'reform_a'
)
SELECT serial, pernum, taxid, spm_id, base_hh_tax, reform_hh_tax,
       base::DOUBLE AS base_resources, reform::DOUBLE AS reform_resources,
       (base < threshold)::INT AS base_pov, (reform < threshold)::INT AS reform_pov,
       (2 * base < threshold)::INT AS base_deeppov, (2 * reform < threshold)::INT AS reform_deeppov,
       (2 * published < threshold)::INT AS spm_deeppov,
       locally_taxed::DOUBLE AS local_base_resources, (locally_taxed < threshold)::INT AS local_reform_pov,
       race_recode, age_recode
FROM taxed
