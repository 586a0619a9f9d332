-- Placed persons with their filing role and final tax unit.
-- uses: placed
WITH marked AS (
    SELECT *, (minor OR student OR disabled_nonworker OR low_income_partner)::INT AS dependent_flag2 FROM placed
), ranked AS (
    SELECT *,
           min(dependent_flag2) OVER (PARTITION BY provisional_taxid) AS dephh,
           row_number() OVER (PARTITION BY provisional_taxid, dependent_flag2 ORDER BY pernum) AS payer_no,
           count(*) OVER (PARTITION BY provisional_taxid, dependent_flag2) AS n_payers
    FROM marked
), named AS (
    SELECT *,
           CASE WHEN dephh = 1 AND dependent_rule = 'Householder' THEN 'Payer'
                WHEN dephh = 1 AND dependent_rule = 'Married Spouse' THEN 'Spouse'
                WHEN dephh = 1 AND dependent_rule = 'College Student' AND taxsize = 1 THEN 'Claimed Dependent'
                WHEN dependent_flag2 = 1 THEN 'Non-Payer'
                WHEN payer_no = 1 THEN 'Payer'
                WHEN payer_no = 2 THEN 'Spouse' END AS payer_id
    FROM ranked
)
SELECT *,
       if(payer_id = 'Claimed Dependent', solo_key, provisional_taxid) AS taxid,
       if(payer_id = 'Claimed Dependent', 1, 0) AS dsi_eligible,
       if(payer_id = 'Non-Payer' AND age <= 23, 1, 0) AS eic_eligible,
       if(payer_id = 'Non-Payer' AND age <= 17, 1, 0) AS ctc_eligible
FROM named
