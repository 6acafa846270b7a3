-- Vehicles on report segments whose passages have no person count.
WITH fd AS (
  SELECT scenario, run_no, veh_no,
         CAST(first(measurem ORDER BY t_entry, measurem, pers NULLS LAST) AS INTEGER) AS measurem,
         CAST(first(t_entry ORDER BY t_entry, measurem, pers NULLS LAST) AS DOUBLE) AS t_entry,
         CAST(first(pers ORDER BY t_entry, measurem, pers NULLS LAST) AS DOUBLE) AS pers
  FROM detector_records
  WHERE measurem IN (3000, 3001, 3002, 3003, 3004, 3005, 3006, 3007, 3008) AND t_entry > 0 AND vehicle_type >= 300
  GROUP BY 1, 2, 3
), occ AS (
  SELECT t.scenario, t.run_no, t.time, t.no, t.veh, t.veh_type, t.trav, t.delay, t.dist, t.dist * 3.28084 AS dist_ft,
         CAST(CASE WHEN t.veh_type < 300 THEN 1.3 WHEN t.veh_type >= 300 THEN fd.pers END AS DOUBLE) AS pers
  FROM traversal_records t
  LEFT JOIN fd ON t.veh_type >= 300 AND fd.scenario = t.scenario AND fd.run_no = t.run_no AND fd.veh_no = t.veh
)
SELECT scenario, run_no, veh, veh_type, count(*) AS rows FROM occ
WHERE no IN (SELECT CAST(tt_seg_no AS INTEGER) FROM segment_lookup) AND pers IS NULL
GROUP BY 1, 2, 3, 4
