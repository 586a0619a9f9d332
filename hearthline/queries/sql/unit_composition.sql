-- uses: members, heads
WITH counts AS (
    SELECT taxid, count(*) AS unit_size,
           count(*) FILTER (payer_id = 'Non-Payer') AS xtot,
           count(*) FILTER (payer_id = 'Non-Payer' AND age > 65) AS elderly_dependents,
           sum(eic_eligible)::BIGINT AS eic_working, least(eic_working, 3) AS eic, sum(ctc_eligible)::BIGINT AS n24,
           count(*) FILTER (age < 6) AS nu06, count(*) FILTER (age < 13) AS nu13,
           count(*) FILTER (age BETWEEN 18 AND 20) AS nu1820, count(*) FILTER (age >= 21) AS n21,
           max(dsi_eligible) AS dsi, bool_or(payer_id = 'Spouse') AS has_spouse
    FROM members
    GROUP BY taxid
)
SELECT counts.* EXCLUDE (has_spouse),
       CASE WHEN mar = 2 AND marhw = 1 AND eic >= 1 THEN 5
            WHEN NOT has_spouse AND mar BETWEEN 2 AND 5 AND xtot >= 1 THEN 4
            WHEN NOT has_spouse THEN 1
            ELSE 2 END AS mars
FROM counts JOIN heads USING (taxid)
