WITH units AS (
    SELECT spm_id, max(st) AS st, least(count(*), 5)::INT AS size_class, max(spm_totval)::DECIMAL(18, 2) AS income,
           max(spm_medxpns) AS expenses
    FROM (SELECT DISTINCT * FROM spm_person)
    GROUP BY spm_id
)
SELECT r.spm_id, r.st, r.size_class, d.spm_id AS donor_spm_id, d.expenses AS imputed_medxpns
FROM units r
LEFT JOIN units d
  ON d.st = r.st AND d.size_class = r.size_class AND d.expenses IS NOT NULL AND d.income - r.income IS NOT NULL
WHERE r.expenses IS NULL
QUALIFY row_number() OVER (PARTITION BY r.spm_id ORDER BY abs(d.income - r.income), d.income, d.spm_id) = 1
