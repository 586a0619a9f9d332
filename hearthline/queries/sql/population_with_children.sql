-- uses: roles
SELECT weighted_persons, count(*) AS n_units
FROM (
    SELECT round(if(min(age) < 18, sum(perwt::DECIMAL(28, 10)), 0), 2)::DECIMAL(18, 2) AS weighted_persons
    FROM roles
    GROUP BY taxid
)
GROUP BY weighted_persons
