-- Travel-time and planning-time index per interval, segment and class, pooled over runs.
WITH b AS (
  SELECT timeint, lo, hi FROM interval_lookup WHERE scheme = 'quarter_hour'
), c AS (
  SELECT DISTINCT veh_cls_res, CAST(veh_type AS INTEGER) AS veh_type FROM vehicle_class_lookup WHERE purpose = 'travel_time'
), r AS (
  SELECT t.scenario, b.timeint, t.no, c.veh_cls_res, t.trav, t.trav - t.delay AS free_flow
  FROM traversal_records t
  JOIN b ON t.time >= b.lo AND t.time < b.hi
  JOIN c ON t.veh_type = c.veh_type
  WHERE t.no IN (SELECT CAST(tt_seg_no AS INTEGER) FROM segment_lookup)
), s AS (
  SELECT scenario, timeint, no, veh_cls_res, avg(trav) AS mean_trav, quantile_cont(trav, 0.95) AS q95_trav,
         avg(free_flow) AS mean_free_flow
  FROM r GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN mean_free_flow > 0 THEN mean_trav / mean_free_flow END AS travel_time_index,
       CASE WHEN mean_free_flow > 0 THEN q95_trav / mean_free_flow END AS planning_time_index
FROM s
