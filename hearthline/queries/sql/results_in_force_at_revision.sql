-- uses: roles, scenarios
WITH asked AS (
    SELECT DISTINCT revision_id, scenario, taxid, issued_at, received_at
    FROM acs_revision LEFT JOIN (SELECT serialno, sporder, taxid FROM roles) USING (serialno, sporder), scenarios
)
SELECT revision_id, asked.scenario, taxid,
       max(run.computed_at) FILTER (run.received_at <= issued_at) AS computed_at,
       first(run.combined ORDER BY run.computed_at DESC) FILTER (run.received_at <= issued_at) AS combined,
       min(run.computed_at) FILTER (run.computed_at > asked.received_at) AS next_computed_at
FROM asked LEFT JOIN scenario_result run ON run.scenario = asked.scenario AND serial * 100000 + unit_code = taxid
GROUP BY revision_id, asked.scenario, taxid
