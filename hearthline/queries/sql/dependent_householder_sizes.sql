-- uses: roles
SELECT taxsize, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM roles
WHERE relate = 1 AND dephh = 1
GROUP BY taxsize
