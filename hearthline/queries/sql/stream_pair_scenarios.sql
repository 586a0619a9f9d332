WITH newest AS (
    SELECT DISTINCT ON (scenario, serial, unit_code) * FROM scenario_result ORDER BY computed_at DESC
)
SELECT serial * 100000 + unit_code AS taxid, base.combined AS base_combined, reform.combined AS reform_combined,
       (reform.combined::DECIMAL(18, 2) - base.combined::DECIMAL(18, 2))::DOUBLE AS tax_change,
       greatest(base.received_at, reform.received_at) AS ready_at
FROM newest base JOIN newest reform USING (serial, unit_code)
WHERE base.scenario = 'baseline' AND reform.scenario = 'reform_a'
