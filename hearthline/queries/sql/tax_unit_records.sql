-- uses: unit_filer_attributes, unit_income, unit_composition
SELECT taxid, flpdyr, mar_p, widow_p, wt_p, age_head, blind_head, e00200p_working, e00900p_working, e00200, e00900,
       e00300, e02400, e01500, ssi_ben, tanf_ben, f2441, elderly_dependents, eic_working, n24, nu06, nu13, nu1820, n21,
       wt, xtot, snap_ben, housing_ben, dsi, unit_size, age_spouse, blind_spouse, e00200s, e00900s, wt_s,
       e00200_working, e00900_working, eic, agi, agi_working, e00200p, e00900p, mars, s006
FROM unit_filer_attributes JOIN unit_income USING (taxid) JOIN unit_composition USING (taxid)
