-- The simulator's node Total volume against the sum of its movement volumes.
WITH m AS (
  SELECT scenario, regexp_replace(movementevaluation_simrun, '^\s+|\s+$', '', 'g') AS simrun, timeint,
         TRY_CAST(NULLIF(regexp_extract(movement, '^([0-9]+)', 1), '') AS INTEGER) AS node_no,
         regexp_replace(movement_direction, '^\s+|\s+$', '', 'g') IS NOT DISTINCT FROM 'Total' AS is_total,
         CAST(vehs_all AS DOUBLE) AS vehs_all
  FROM movement_results
)
SELECT scenario, simrun, timeint, node_no,
       count(*) FILTER (WHERE is_total) AS totals,
       sum(vehs_all) FILTER (WHERE is_total) AS total_vehs,
       sum(vehs_all) FILTER (WHERE NOT is_total) AS movement_vehs,
       sum(vehs_all) FILTER (WHERE is_total) - sum(vehs_all) FILTER (WHERE NOT is_total) AS diff
FROM m GROUP BY 1, 2, 3, 4
