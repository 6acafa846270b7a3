-- Pooled mean, 95th percentile and buffer index of travel time per interval, segment and class.
WITH b AS (
  SELECT timeint, lo, hi FROM interval_lookup WHERE scheme = 'quarter_hour'
), c AS (
  SELECT DISTINCT veh_cls_res, CAST(veh_type AS INTEGER) AS veh_type FROM vehicle_class_lookup WHERE purpose = 'travel_time'
), r AS (
  SELECT t.scenario, b.timeint, t.no, c.veh_cls_res, t.trav
  FROM traversal_records t
  JOIN b ON t.time >= b.lo AND t.time < b.hi
  JOIN c ON t.veh_type = c.veh_type
  WHERE t.no IN (SELECT CAST(tt_seg_no AS INTEGER) FROM segment_lookup)
), s AS (
  SELECT scenario, timeint, no, veh_cls_res, count(trav) AS n, avg(trav) AS mean_trav,
         quantile_cont(trav, 0.95) AS q95_trav
  FROM r GROUP BY 1, 2, 3, 4
)
SELECT *, (q95_trav - mean_trav) / NULLIF(mean_trav, 0) AS buffer_index FROM s
