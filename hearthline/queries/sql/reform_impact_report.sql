-- uses: spm_unit_summary
SELECT count(*) AS n_spm_units,
       coalesce(sum(weight * (threshold - base_resources)) FILTER (base_resources < threshold), 0) AS base_gap,
       coalesce(sum(weight * (threshold - reform_resources)) FILTER (reform_resources < threshold), 0) AS reform_gap,
       base_gap - reform_gap AS gap_difference,
       coalesce(sum(weight * base_resources), 0) AS base_total,
       coalesce(sum(weight * reform_resources), 0) AS reform_total,
       reform_total - base_total AS total_difference
FROM (SELECT *, wt / n_members AS weight FROM spm_unit_summary)
