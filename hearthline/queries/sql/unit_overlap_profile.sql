-- uses: members
WITH spans AS (
    SELECT taxid, count(DISTINCT spm_id) > 1 AS spanning FROM members GROUP BY taxid
), units AS (
    SELECT count(DISTINCT taxid) FILTER (kept) AS n_kept, count(DISTINCT taxid) FILTER (NOT kept) AS n_rejected,
           count(DISTINCT taxid) FILTER (spanning) AS n_spanning, count(*) AS n, sum(perwt) AS weight
    FROM members JOIN spans USING (taxid)
    GROUP BY spm_id
)
SELECT n_kept, n_rejected, n_spanning, count(*) AS n_spm_units, sum(n)::BIGINT AS n_persons, sum(weight) AS population
FROM units
GROUP BY ALL
