-- Time gap between consecutive buses of a route group on each segment, per scenario and run.
WITH seg AS (
  SELECT CAST(tt_seg_no AS INTEGER) AS tt_seg_no, tt_seg_name, direction FROM segment_lookup
), cls AS (
  SELECT DISTINCT veh_cls_res, CAST(veh_type AS INTEGER) AS veh_type FROM vehicle_class_lookup WHERE purpose = 'headway'
), r AS (
  SELECT t.scenario, t.run_no, s.direction, s.tt_seg_no, s.tt_seg_name, c.veh_cls_res, t.veh, t.veh_type, t.time
  FROM traversal_records t JOIN seg s ON t.no = s.tt_seg_no JOIN cls c ON t.veh_type = c.veh_type
), g AS (
  SELECT *, time - lag(time) OVER (PARTITION BY scenario, run_no, direction, tt_seg_no, veh_cls_res
                                   ORDER BY time NULLS FIRST, veh NULLS FIRST) AS headway
  FROM r
)
SELECT g.scenario, g.run_no, g.direction, g.tt_seg_no, g.tt_seg_name, g.veh_cls_res, g.veh, g.veh_type, g.time, g.headway,
       i.timeint, i.label AS interval_label, CAST(i.ord AS INTEGER) AS interval_ord
FROM g LEFT JOIN interval_lookup i ON i.scheme = 'hourly' AND g.time >= i.lo AND g.time < i.hi
