-- Members with their resources before federal tax, and their threshold, as exact decimals.
-- uses: members
SELECT *,
       list_sum([0, spm_totval, spm_snapsub, spm_caphousesub, spm_schlunch, spm_engval, spm_wicval,
                 -spm_sttax, -spm_capwkccxpns, -spm_medxpns]::DECIMAL(18, 2)[])::DECIMAL(18, 2) AS before_tax,
       coalesce(spm_totval, 0)::DECIMAL(18, 2) AS cash_income,
       spm_resources::DECIMAL(18, 2) AS published,
       spm_povthreshold::DECIMAL(18, 2) AS threshold
FROM members
