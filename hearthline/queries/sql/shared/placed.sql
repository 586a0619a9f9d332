-- Classified persons in their provisional tax units. Students follow their father, and then their mother.
-- uses: classified
WITH flagged AS (
    SELECT *,
           count(*) OVER (PARTITION BY serial, famunit, subfam) AS taxsize,
           CASE WHEN subfam = 0 AND dependent_rule IS NOT NULL THEN 1 END AS dependent_flag,
           subfam = 0 AND dependent_rule IS NULL AS alone,
           (student AND poploc <> 0)::INT AS pop_flag,
           (student AND momloc <> 0)::INT AS mom_flag
    FROM classified
), after_father AS (
    SELECT p.* REPLACE (if(p.pop_flag = 1, coalesce(f.subfam, p.subfam), p.subfam) AS subfam)
    FROM flagged p LEFT JOIN flagged f ON f.serial = p.serial AND f.pernum = p.poploc
), after_mother AS (
    SELECT p.* REPLACE (if(p.mom_flag = 1, coalesce(m.subfam, p.subfam), p.subfam) AS subfam)
    FROM after_father p LEFT JOIN after_father m ON m.serial = p.serial AND m.pernum = p.momloc
)
SELECT *,
       serial * 100000 + 10000 + famunit * 100 + pernum AS solo_key,
       if(alone, solo_key, serial * 100000 + famunit * 100 + subfam) AS provisional_taxid
FROM after_mother
