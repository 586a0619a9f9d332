-- Every scenario that has a result.
SELECT DISTINCT scenario FROM scenario_result
