-- Linked persons with the dependency tests and their reporting groups.
-- uses: linked
SELECT *,
       age < 18 AS minor,
       coalesce(sploc <> 0 AND mar = 1, false) AS married_partner,
       coalesce(sploc <> 0 AND pincp BETWEEN 0 AND 4300 AND mar BETWEEN 2 AND 5, false) AS low_income_partner,
       coalesce(age BETWEEN 18 AND 23 AND sch BETWEEN 2 AND 3, false) AS student,
       coalesce(dis = 1 AND wkhp IS NULL, false) AS disabled_nonworker,
       CASE WHEN relate = 1 THEN 'Householder'
            WHEN minor THEN 'Under 18'
            WHEN married_partner THEN 'Married Spouse'
            WHEN low_income_partner THEN 'Dependent Unmarried Spouse'
            WHEN student THEN 'College Student'
            WHEN disabled_nonworker THEN 'Person with Disability' END AS dependent_rule,
       CASE deye WHEN 1 THEN 1 WHEN 2 THEN 0 END AS blind,
       CASE WHEN age < 18 THEN 'Child' WHEN age > 65 THEN 'Senior' ELSE 'Adult' END AS age_recode,
       CASE WHEN hispanic = 1 THEN 'Hispanic (Any Race)'
            WHEN hispanic = 0 AND race BETWEEN 1 AND 4
            THEN ['White', 'Black', 'Asian', 'Other'][race] || ' (Non-Hispanic)' END AS race_recode
FROM linked
