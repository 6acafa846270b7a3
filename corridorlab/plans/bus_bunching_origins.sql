-- Where buses start to bunch: passages, bunched passages and first bunched passages per segment and route group.
WITH seg AS (
  SELECT CAST(tt_seg_no AS INTEGER) AS tt_seg_no, tt_seg_name, direction FROM segment_lookup
), cls AS (
  SELECT DISTINCT veh_cls_res, CAST(veh_type AS INTEGER) AS veh_type FROM vehicle_class_lookup WHERE purpose = 'headway'
), r AS (
  SELECT DISTINCT t.scenario, t.run_no, s.direction, s.tt_seg_no, s.tt_seg_name, c.veh_cls_res, t.veh, t.veh_type, t.time
  FROM traversal_records t JOIN seg s ON t.no = s.tt_seg_no JOIN cls c ON t.veh_type = c.veh_type
), g AS (
  SELECT *, time - lag(time) OVER (PARTITION BY scenario, run_no, direction, tt_seg_no, veh_cls_res ORDER BY time, veh) AS headway
  FROM r
), b AS (
  SELECT g.*, headway < 0.25 * avg(headway) OVER (PARTITION BY scenario, direction, tt_seg_no, veh_cls_res) AS bunched
  FROM g JOIN interval_lookup i ON i.scheme = 'hourly' AND g.time >= i.lo AND g.time < i.hi
  WHERE headway IS NOT NULL
), f AS (
  SELECT *, bunched AND row_number() OVER (PARTITION BY scenario, run_no, veh, direction, veh_cls_res
                                           ORDER BY bunched DESC, time, tt_seg_no) = 1 AS starts
  FROM b
)
SELECT scenario, direction, tt_seg_no, tt_seg_name, veh_cls_res, count(*) AS passages,
       count(*) FILTER (WHERE bunched) AS bunched, count(*) FILTER (WHERE starts) AS starts
FROM f GROUP BY ALL
