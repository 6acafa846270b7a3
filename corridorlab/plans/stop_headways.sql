-- Hourly regularity of the gaps between valid bus detections at each stop detector.
WITH v AS (
  SELECT * FROM detector_records
  WHERE measurem IN (3000, 3001, 3002, 3003, 3004, 3005, 3006, 3007, 3008) AND t_entry > 0 AND vehicle_type >= 300
), c AS (
  SELECT DISTINCT veh_cls_res, CAST(veh_type AS INTEGER) AS veh_type FROM vehicle_class_lookup WHERE purpose = 'headway'
), g AS (
  SELECT v.scenario, v.run_no, v.measurem, c.veh_cls_res, v.t_entry,
         v.t_entry - lag(v.t_entry) OVER (PARTITION BY v.scenario, v.run_no, v.measurem, c.veh_cls_res
                                          ORDER BY v.t_entry NULLS FIRST, v.veh_no NULLS FIRST) AS gap
  FROM v JOIN c ON v.vehicle_type = c.veh_type
)
SELECT g.scenario, g.measurem, g.veh_cls_res, i.timeint, count(g.gap) AS gaps, avg(g.gap) AS mean_gap,
       stddev_samp(g.gap) AS std_gap, stddev_samp(g.gap) / avg(g.gap) AS cv_gap
FROM g JOIN interval_lookup i ON i.scheme = 'hourly' AND g.t_entry >= i.lo AND g.t_entry < i.hi
WHERE g.gap IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(g.gap) >= 2 AND avg(g.gap) <> 0
