-- The survey file with each person's last revision applied.
WITH latest AS (
    SELECT * FROM acs_revision
    QUALIFY row_number() OVER (PARTITION BY serialno, sporder ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT DISTINCT * FROM acs_person ANTI JOIN latest USING (serialno, sporder)
UNION ALL BY NAME
SELECT * EXCLUDE (change_kind, issued_at, received_at) FROM latest WHERE change_kind = 'upsert'
