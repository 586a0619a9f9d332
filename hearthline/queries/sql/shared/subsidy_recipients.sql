-- The reporting area's persons with a housing subsidy, and their income band.
-- uses: linked
SELECT *, CASE WHEN spm_totval > 19999 THEN 5
               WHEN spm_totval IS NULL OR spm_totval < 0 OR spm_totval <> floor(spm_totval) THEN 6
               WHEN spm_totval < 5000 THEN 1
               WHEN spm_totval < 10000 THEN 2
               WHEN spm_totval < 15000 THEN 3
               ELSE 4 END AS band_order
FROM linked
WHERE puma BETWEEN 4203201 AND 4203211 AND spm_caphousesub > 0
