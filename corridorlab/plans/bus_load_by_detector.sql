-- Passenger load of buses at each stop detector per scenario, route group and hour.
WITH v AS (
  SELECT * FROM detector_records
  WHERE measurem IN (3000, 3001, 3002, 3003, 3004, 3005, 3006, 3007, 3008) AND t_entry > 0 AND vehicle_type >= 300
), c AS (
  SELECT DISTINCT veh_cls_res, CAST(veh_type AS INTEGER) AS veh_type FROM vehicle_class_lookup WHERE purpose = 'headway'
)
SELECT v.scenario, v.measurem, c.veh_cls_res, i.timeint, count(*) AS detections,
       avg(v.pers) AS mean_pers, max(v.pers) AS max_pers
FROM v JOIN c ON v.vehicle_type = c.veh_type
JOIN interval_lookup i ON i.scheme = 'hourly' AND v.t_entry >= i.lo AND v.t_entry < i.hi
GROUP BY 1, 2, 3, 4
