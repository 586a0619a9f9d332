-- uses: outcomes, match_stray_households
WITH recovered AS (
    WITH spm_person AS (
        SELECT s.* REPLACE (target_serialno AS serialno)
        FROM spm_stray s JOIN match_stray_households ON stray_serialno = upper(trim(s.serialno, ' '))
        WHERE status = 'matched'
    )
    FROM ({{outcomes}})
), persons AS (
    SELECT scenario, st, perwt, tax, poor, false AS is_recovered FROM outcomes
    UNION ALL SELECT scenario, st, perwt, tax, poor, true FROM recovered
)
SELECT scenario, st,
       count(*) FILTER (NOT is_recovered) AS n_linked,
       count(*) FILTER (is_recovered) AS n_recovered,
       count(*) FILTER (is_recovered AND tax IS NULL) AS n_untaxed,
       sum(if(is_recovered, perwt, 0)) / sum(perwt) AS recovered_share,
       sum(if(poor = 1, perwt, 0)) FILTER (NOT is_recovered) / sum(perwt) FILTER (NOT is_recovered) AS linked_rate,
       sum(if(poor = 1, perwt, 0)) FILTER (is_recovered) / sum(perwt) FILTER (is_recovered) AS recovered_rate,
       sum(if(poor = 1, perwt, 0)) / sum(perwt) AS poverty_rate,
       poverty_rate - linked_rate AS rate_change
FROM persons
GROUP BY scenario, st
