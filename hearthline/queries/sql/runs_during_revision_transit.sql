WITH transits AS (
    SELECT DISTINCT revision_id, coalesce(r.st, a.st) AS st, issued_at, received_at AS arrived_at,
           left(serialno, 4) || right(serialno, 7) AS household
    FROM acs_revision r LEFT JOIN acs_person a USING (serialno, sporder)
), households AS (
    SELECT DISTINCT serial, left(cbserial, 4) || right(cbserial, 7) AS household FROM ipums_person
), runs AS (
    SELECT scenario, run.st, count(revision_id) AS in_transit, count(h.serial) AS of_own_household
    FROM (SELECT DISTINCT * FROM scenario_result) run
    LEFT JOIN transits t ON t.st = run.st AND issued_at <= computed_at AND computed_at < arrived_at
    LEFT JOIN households h ON h.serial = run.serial AND h.household = t.household
    GROUP BY scenario, run.st, run.serial, unit_code, computed_at
)
SELECT scenario, st, count(*) AS n_runs, count(*) FILTER (in_transit > 0) AS n_exposed,
       sum(in_transit)::BIGINT AS n_overlaps, max(in_transit) AS max_in_transit,
       count(*) FILTER (of_own_household > 0) AS n_stale
FROM runs
GROUP BY ALL
