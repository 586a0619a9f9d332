-- uses: linked
SELECT a.st, CASE WHEN a.agep < 18 THEN 'Child' WHEN a.agep > 65 THEN 'Senior' ELSE 'Adult' END AS age_recode,
       count(*) AS n_persons, count(serial) AS n_linked,
       sum(if(serial IS NULL, 0, a.pwgtp)) / sum(a.pwgtp) AS linked_share
FROM (SELECT DISTINCT * FROM acs_person WHERE contains(serialno, 'HU')) a LEFT JOIN linked USING (serialno, sporder)
GROUP BY ALL
