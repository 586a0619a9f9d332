-- Persons, units and poverty rates per scenario over all linked persons.
-- uses: scenarios, outcomes, heads, upsert_scenario_results
SELECT s.scenario, count(pernum) AS n_persons,
       (SELECT count(*) FROM heads) AS n_units,
       (SELECT count(combined) FROM heads JOIN upsert_scenario_results r USING (taxid)
        WHERE r.scenario = s.scenario) AS n_units_with_tax,
       coalesce(sum(perwt), 0) AS population,
       sum(if(poor = 1, perwt, 0)) / sum(perwt) AS poverty_rate,
       sum(if(deep = 1, perwt, 0)) / sum(perwt) AS deep_rate
FROM scenarios s LEFT JOIN outcomes o ON o.scenario = s.scenario
GROUP BY s.scenario
