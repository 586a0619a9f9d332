-- uses: classified
SELECT serial, pernum, minor, married_partner, low_income_partner, student, disabled_nonworker, dependent_rule,
       if(age > 17, 'Over 18', 'Under 18') AS flag_18,
       CASE WHEN pincp > 4300 THEN 'Income Earned' WHEN pincp <= 4300 THEN 'No Income' END AS flag_inc,
       blind
FROM classified
