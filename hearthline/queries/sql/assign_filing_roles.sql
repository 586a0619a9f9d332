-- uses: roles
SELECT serial, pernum, taxid, dependent_flag2, dephh, payer_id, dsi_eligible, eic_eligible, ctc_eligible
FROM roles
