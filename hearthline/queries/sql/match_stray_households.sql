WITH RECURSIVE persons AS MATERIALIZED (
    SELECT true AS is_stray, upper(trim(serialno, ' ')) AS household, sporder, st, age, wt FROM spm_stray
    UNION
    SELECT false, upper(trim(serialno, ' ')) AS household, sporder, st, agep, pwgtp FROM acs_person
    WHERE contains(household, 'HU') AND household NOT IN (SELECT upper(trim(serialno, ' ')) FROM spm_person)
), households AS MATERIALIZED (
    SELECT is_stray, household, min(st) AS st, list(DISTINCT sporder) AS members FROM persons GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT s.household AS stray, t.household AS target, len(list_distinct(s.members || t.members)) AS n_either,
           CASE WHEN length(stray) = length(target)
                THEN len([i FOR i IN range(1, length(stray) + 1) IF s.household[i] <> t.household[i]]) END AS n_wrong
    FROM households s JOIN households t ON s.st = t.st AND left(s.household, 4) = left(t.household, 4)
    WHERE s.is_stray AND NOT t.is_stray AND n_wrong <= 2
), ranked AS MATERIALIZED (
    SELECT stray, target, count(DISTINCT s.sporder) / n_either AS score,
           row_number() OVER (ORDER BY score DESC, n_wrong, stray, target) AS turn
    FROM candidates
    JOIN persons s ON s.is_stray AND s.household = stray
    JOIN persons t ON NOT t.is_stray AND t.household = target AND t.sporder = s.sporder
    WHERE abs(s.age - t.age) <= 1 AND abs(s.wt - t.wt) <= 1
    GROUP BY stray, target, n_either, n_wrong
    HAVING score > 0.5
), taken(turns, strays, targets) AS (
    SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT turn, if(stray IN strays OR target IN targets, strays, strays || [stray]),
           if(stray IN strays OR target IN targets, targets, targets || [target])
    FROM taken JOIN ranked ON turn = turns + 1
), matches AS (
    SELECT unnest(strays) AS stray, unnest(targets) AS target FROM (FROM taken ORDER BY turns DESC LIMIT 1)
)
SELECT household AS stray_serialno, len(members) AS n_members,
       CASE WHEN target IS NOT NULL THEN 'matched'
            WHEN household IN (SELECT stray FROM candidates) THEN 'rejected'
            ELSE 'no_candidate' END AS status,
       target AS target_serialno, score
FROM households LEFT JOIN (matches JOIN ranked USING (stray, target)) ON stray = household
WHERE is_stray
