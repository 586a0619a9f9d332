WITH persons AS (
    SELECT DISTINCT * FROM ipums_person
), pointers AS (
    SELECT *, unnest(['sploc', 'momloc', 'poploc']) AS pointer_name, unnest([sploc, momloc, poploc]) AS target_pernum
    FROM persons
)
SELECT p.serial, p.pernum, pointer_name, target_pernum,
       CASE WHEN target_pernum = p.pernum THEN 'self'
            WHEN t.pernum IS NULL THEN 'dangling'
            WHEN pointer_name = 'sploc' AND t.sploc <> p.pernum THEN 'not_mutual'
            WHEN pointer_name <> 'sploc' AND (t.momloc = p.pernum OR t.poploc = p.pernum) THEN 'circular'
            WHEN (p.sploc = t.pernum)::INT + (p.momloc = t.pernum)::INT + (p.poploc = t.pernum)::INT > 1
            THEN 'same_target' END AS problem
FROM pointers p LEFT JOIN persons t ON t.serial = p.serial AND t.pernum = target_pernum
WHERE target_pernum <> 0 AND problem IS NOT NULL
