-- uses: compare_baseline_reform, linked
WITH units AS (
    SELECT linked.spm_id, count(*) AS n_members, sum(wt) AS wt, max(spm_povthreshold) AS threshold,
           max(spm_resources) AS published_resources, max(base_resources) AS base_resources,
           max(reform_resources) AS reform_resources
    FROM compare_baseline_reform JOIN linked USING (serial, pernum)
    WHERE puma BETWEEN 4203201 AND 4203211
    GROUP BY linked.spm_id
)
SELECT *, CASE WHEN reform_resources < threshold THEN published_resources
               WHEN threshold IS NOT NULL THEN reform_resources END AS closedgap_resources
FROM units
