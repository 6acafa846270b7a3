-- Each movement's share of its intersection's and approach's vehicle-delay total.
WITH m AS (
  SELECT scenario,
         regexp_replace(movementevaluation_simrun, '^\s+|\s+$', '', 'g') AS simrun,
         timeint, movement, movement_direction,
         regexp_replace(movement_direction, '^\s+|\s+$', '', 'g') AS dir_t,
         TRY_CAST(NULLIF(regexp_extract(movement, '^([0-9]+)', 1), '') AS INTEGER) AS node_no,
         regexp_replace(regexp_extract(movement, '^[^:]*:[^\pL\pN_]?([^@]*)', 1), '^\s+|\s+$', '', 'g') AS raw_from,
         regexp_replace(regexp_extract(movement, '^[^@]*@[^:]*:[^\pL\pN_]?([^@]*)', 1), '^\s+|\s+$', '', 'g') AS to_link,
         movement_fromlink_level,
         CAST(qlen AS DOUBLE) AS qlen, CAST(qlenmax AS DOUBLE) AS qlenmax,
         CAST(vehs_all AS DOUBLE) AS vehs_all, CAST(vehdelay_all AS DOUBLE) AS vehdelay_all
  FROM movement_results
), f AS (
  SELECT *, CASE WHEN raw_from = '' AND to_link <> '' THEN to_link ELSE raw_from END AS from_link
  FROM m
  WHERE simrun IN ('AVG')
    AND (movement_fromlink_level = 1 OR movement_fromlink_level IS NULL)
    AND dir_t IS DISTINCT FROM 'Total'
), o AS (
  SELECT CAST(node_no AS INTEGER) AS o_node, regexp_replace(movement_direction, '^\s+|\s+$', '', 'g') AS o_dir,
         regexp_replace(from_link, '^\s+|\s+$', '', 'g') AS o_from, regexp_replace(to_link, '^\s+|\s+$', '', 'g') AS o_to,
         min(regexp_replace(movement_direction_unique, '^\s+|\s+$', '', 'g')) AS o_unique
  FROM movement_override_lookup GROUP BY 1, 2, 3, 4
), d AS (
  SELECT CAST(node_no AS INTEGER) AS d_node, regexp_replace(movement_direction_unique, '^\s+|\s+$', '', 'g') AS d_unique,
         first(regexp_replace(direction_results, '^\s+|\s+$', '', 'g') ORDER BY row_order) AS direction_results
  FROM direction_lookup GROUP BY 1, 2
), u AS (
  SELECT f.*, coalesce(o.o_unique, f.dir_t) AS movement_direction_unique
  FROM f LEFT JOIN o
    ON f.node_no IS NOT DISTINCT FROM o.o_node AND f.dir_t IS NOT DISTINCT FROM o.o_dir
   AND f.from_link IS NOT DISTINCT FROM o.o_from AND f.to_link IS NOT DISTINCT FROM o.o_to
), md AS (
  SELECT u.scenario, u.simrun, u.timeint, u.movement, u.node_no, u.movement_direction,
         u.from_link, u.to_link, u.movement_direction_unique, d.direction_results,
         NULLIF(regexp_extract(d.direction_results, '(\S{2})', 1), '') AS main_dir,
         u.qlen, u.qlenmax, u.vehs_all, u.vehdelay_all
  FROM u LEFT JOIN d ON u.node_no = d.d_node AND u.movement_direction_unique = d.d_unique
), nv AS (
  SELECT scenario, simrun, timeint, node_no, sum(vehs_all) AS node_vehs FROM md GROUP BY 1, 2, 3, 4
), av AS (
  SELECT scenario, simrun, timeint, node_no, main_dir, sum(vehs_all) AS approach_vehs
  FROM md WHERE main_dir IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), j AS (
  SELECT md.*, nv.node_vehs, av.approach_vehs, coalesce(md.vehs_all * md.vehdelay_all, 0) AS contribution
  FROM md
  LEFT JOIN nv ON md.scenario IS NOT DISTINCT FROM nv.scenario AND md.simrun IS NOT DISTINCT FROM nv.simrun
   AND md.timeint IS NOT DISTINCT FROM nv.timeint AND md.node_no IS NOT DISTINCT FROM nv.node_no
  LEFT JOIN av ON md.scenario IS NOT DISTINCT FROM av.scenario AND md.simrun IS NOT DISTINCT FROM av.simrun
   AND md.timeint IS NOT DISTINCT FROM av.timeint AND md.node_no IS NOT DISTINCT FROM av.node_no
   AND md.main_dir = av.main_dir
)
SELECT scenario, simrun, timeint, node_no, movement, main_dir, direction_results, node_vehs, approach_vehs, contribution,
       contribution / NULLIF(node_vehs, 0) AS node_share, contribution / NULLIF(approach_vehs, 0) AS approach_share
FROM j
