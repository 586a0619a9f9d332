-- uses: heads, members
SELECT h.taxid, 2018 AS flpdyr, h.mar AS mar_p, h.marhw AS widow_p, h.perwt AS wt_p, h.age AS age_head,
       h.blind AS blind_head, h.wagp AS e00200p_working, h.semp AS e00900p_working, h.spm_childcarexpns AS f2441,
       h.spm_snapsub AS snap_ben, h.spm_caphousesub AS housing_ben,
       s.age AS age_spouse, s.blind AS blind_spouse, s.wagp AS e00200s, s.semp AS e00900s, s.perwt AS wt_s,
       (SELECT sum(perwt) FROM members m WHERE m.taxid = h.taxid) AS wt,
       h.perwt + coalesce(s.perwt, 0) AS s006
FROM heads h LEFT JOIN members s ON s.taxid = h.taxid AND s.payer_id = 'Spouse'
