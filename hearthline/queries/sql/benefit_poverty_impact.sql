WITH removals AS (
    SELECT wt, CASE WHEN age < 18 THEN 'Child' WHEN age > 65 THEN 'Senior' ELSE 'Adult' END AS age_recode,
           spm_resources::DECIMAL(18, 2) AS resources, spm_povthreshold::DECIMAL(18, 2) AS threshold,
           unnest(['spm_snapsub', 'spm_caphousesub', 'spm_schlunch', 'spm_engval', 'spm_wicval',
                   'spm_sttax', 'spm_capwkccxpns', 'spm_medxpns']) AS component,
           unnest([-spm_snapsub, -spm_caphousesub, -spm_schlunch, -spm_engval, -spm_wicval,
                   spm_sttax, spm_capwkccxpns, spm_medxpns])::DECIMAL(18, 2) AS change
    FROM (SELECT DISTINCT * FROM spm_person)
    WHERE spm_resources IS NOT NULL AND spm_povthreshold IS NOT NULL
), flagged AS (
    SELECT *, resources < threshold AS poor_with, resources + coalesce(change, 0) < threshold AS poor_without
    FROM removals
)
SELECT component, age_recode,
       sum(if(poor_with, wt, 0)) / sum(wt) AS rate_with, sum(if(poor_without, wt, 0)) / sum(wt) AS rate_without,
       sum(if(poor_without AND NOT poor_with, wt, 0)) AS lifted,
       sum(if(poor_with AND NOT poor_without, wt, 0)) AS pushed
FROM flagged
GROUP BY component, age_recode
