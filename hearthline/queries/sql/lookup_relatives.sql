-- uses: linked
SELECT p.serial, p.pernum, s.age AS partner_age, s.pincp AS partner_income, m.age AS mother_age,
       m.pincp AS mother_income, f.age AS father_age, f.pincp AS father_income
FROM linked p
LEFT JOIN linked s ON s.serial = p.serial AND s.pernum = p.sploc
LEFT JOIN linked m ON m.serial = p.serial AND m.pernum = p.momloc
LEFT JOIN linked f ON f.serial = p.serial AND f.pernum = p.poploc
