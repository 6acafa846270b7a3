-- Requested runs missing from each scenario's node results.
WITH s AS (
  SELECT DISTINCT scenario FROM movement_results
), r AS (
  SELECT 'AVG' AS simrun
), have AS (
  SELECT DISTINCT scenario, regexp_replace(movementevaluation_simrun, '^\s+|\s+$', '', 'g') AS simrun FROM movement_results
  WHERE regexp_replace(movementevaluation_simrun, '^\s+|\s+$', '', 'g') IN ('AVG')
)
SELECT s.scenario, r.simrun, EXISTS (SELECT 1 FROM have h WHERE h.scenario = s.scenario) AS scenario_has_any
FROM s CROSS JOIN r
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.scenario = s.scenario AND h.simrun = r.simrun)
