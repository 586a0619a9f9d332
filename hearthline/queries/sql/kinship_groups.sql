WITH RECURSIVE persons AS (
    SELECT DISTINCT * FROM ipums_person
), kin(serial, pernum, other) AS (
    SELECT serial, pernum, pernum FROM persons
    UNION
    SELECT kin.serial, kin.pernum, b.pernum
    FROM kin
    JOIN persons a ON a.serial = kin.serial AND a.pernum = kin.other
    JOIN persons b ON b.serial = kin.serial
    WHERE b.pernum IN (a.sploc, a.momloc, a.poploc) OR a.pernum IN (b.sploc, b.momloc, b.poploc)
), parents AS (
    SELECT c.serial, c.pernum, p.pernum AS other
    FROM persons c JOIN persons p USING (serial)
    WHERE p.pernum IN (c.momloc, c.poploc) AND p.pernum <> c.pernum
), ancestors(serial, pernum, other) AS (
    FROM parents
    UNION
    SELECT a.serial, a.pernum, p.other FROM ancestors a JOIN parents p ON p.serial = a.serial AND p.pernum = a.other
), lines AS (
    SELECT serial, pernum, count(*) FILTER (other <> pernum) AS n, bool_or(other = pernum) AS circular
    FROM ancestors
    GROUP BY ALL
), circles AS (
    SELECT kin.serial, kin.pernum, min(other) AS kin_group, count(*) AS group_size,
           count(DISTINCT famunit) AS n_famunits
    FROM kin JOIN persons p ON p.serial = kin.serial AND p.pernum = kin.other
    GROUP BY ALL
)
SELECT circles.*, coalesce(n, 0) AS n_ancestors, coalesce(circular, false) AS in_cycle
FROM circles LEFT JOIN lines USING (serial, pernum)
