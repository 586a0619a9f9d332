-- uses: tax_unit_records, upsert_scenario_results
SELECT u.taxid, agi, mars,
       base.combined AS base_combined, base.aftertax_income AS base_aftertax_income,
       a.combined AS reform_a_combined, a.aftertax_income AS reform_a_aftertax_income,
       b.combined AS reform_b_combined, b.aftertax_income AS reform_b_aftertax_income
FROM tax_unit_records u
LEFT JOIN upsert_scenario_results base ON base.taxid = u.taxid AND base.scenario = 'baseline'
LEFT JOIN upsert_scenario_results a ON a.taxid = u.taxid AND a.scenario = 'reform_a'
LEFT JOIN upsert_scenario_results b ON b.taxid = u.taxid AND b.scenario = 'reform_b'
