SELECT scenario, serial * 100000 + unit_code AS taxid, st, combined, aftertax_income, computed_at
FROM scenario_result
QUALIFY row_number() OVER (PARTITION BY scenario, serial, unit_code ORDER BY computed_at DESC) = 1
