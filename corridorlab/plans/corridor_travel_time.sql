-- End-to-end corridor travel time, delay and speed per direction and class.
WITH report AS (
WITH fd AS (
  SELECT scenario, run_no, veh_no,
         CAST(first(measurem ORDER BY t_entry, measurem, pers NULLS LAST) AS INTEGER) AS measurem,
         CAST(first(t_entry ORDER BY t_entry, measurem, pers NULLS LAST) AS DOUBLE) AS t_entry,
         CAST(first(pers ORDER BY t_entry, measurem, pers NULLS LAST) AS DOUBLE) AS pers
  FROM detector_records
  WHERE measurem IN (3000, 3001, 3002, 3003, 3004, 3005, 3006, 3007, 3008) AND t_entry > 0 AND vehicle_type >= 300
  GROUP BY 1, 2, 3
), bins AS (
  SELECT timeint AS b_timeint, lo, hi FROM interval_lookup WHERE scheme = 'quarter_hour'
), t AS (
  SELECT r.scenario, r.run_no, r.time, r.no, r.veh, r.veh_type, r.trav, r.delay, r.dist, b.b_timeint AS timeint
  FROM traversal_records r JOIN bins b ON r.time >= b.lo AND r.time < b.hi
  WHERE r.no IN (SELECT CAST(tt_seg_no AS INTEGER) FROM segment_lookup)
), occ AS (
  SELECT t.*, t.dist * 3.28084 AS dist_ft,
         CASE WHEN t.veh_type < 300 THEN 1.3 WHEN t.veh_type >= 300 THEN fd.pers END AS pers
  FROM t LEFT JOIN fd ON t.veh_type >= 300 AND fd.scenario = t.scenario AND fd.run_no = t.run_no AND fd.veh_no = t.veh
), cls AS (
  SELECT DISTINCT veh_cls_res, CAST(veh_type AS INTEGER) AS veh_type FROM vehicle_class_lookup WHERE purpose = 'travel_time'
), rows AS (
  SELECT occ.*, cls.veh_cls_res FROM occ JOIN cls ON occ.veh_type = cls.veh_type
), by_run AS (
  SELECT scenario, run_no, timeint, no, veh_cls_res,
         avg(trav) AS avg_trav, quantile_cont(trav, 0.95) AS q95_trav, avg(delay) AS avg_veh_delay,
         avg(dist_ft) AS avg_dist_ft, count(*) AS tot_veh, sum(pers) AS tot_pers,
         sum(pers * delay) AS tot_pers_delay, sum(pers * delay) / NULLIF(sum(pers), 0) AS avg_pers_delay
  FROM rows GROUP BY 1, 2, 3, 4, 5
), r AS (
  SELECT scenario, timeint, no, veh_cls_res,
         avg(avg_trav) AS a_trav, avg(q95_trav) AS a_q95, avg(avg_veh_delay) AS a_vd, avg(avg_pers_delay) AS a_pd,
         avg(CAST(tot_veh AS DOUBLE)) AS a_tv, avg(tot_pers) AS a_tp, avg(avg_dist_ft) AS a_df
  FROM by_run GROUP BY 1, 2, 3, 4
)
SELECT r.scenario, r.timeint, il.label AS interval_label, CAST(il.ord AS INTEGER) AS interval_ord,
       s.direction, CAST(s.sort_order AS INTEGER) AS sort_order, CAST(s.tt_seg_no AS INTEGER) AS tt_seg_no,
       s.tt_seg_name, r.veh_cls_res,
       round_even((a_trav) * 100, 0) / 100 AS avg_trav,
       round_even((a_df / NULLIF(a_trav, 0) / 1.47) * 100, 0) / 100 AS avg_speed,
       round_even((a_q95) * 100, 0) / 100 AS q95_trav,
       round_even((a_vd) * 100, 0) / 100 AS avg_veh_delay,
       round_even((a_pd) * 100, 0) / 100 AS avg_pers_delay,
       round_even((a_tv) * 100, 0) / 100 AS tot_veh,
       round_even((a_tp) * 100, 0) / 100 AS tot_pers,
       round_even((a_df) * 100, 0) / 100 AS avg_dist_ft
FROM r JOIN segment_lookup s ON r.no = CAST(s.tt_seg_no AS INTEGER)
LEFT JOIN interval_lookup il ON il.scheme = 'quarter_hour' AND il.timeint = r.timeint
)
SELECT scenario, timeint, direction, veh_cls_res, count(*) AS segments, sum(avg_trav) AS corridor_trav,
       sum(avg_veh_delay) AS corridor_delay, sum(avg_dist_ft) AS corridor_dist_ft,
       round_even((sum(avg_dist_ft) / NULLIF(sum(avg_trav), 0) / 1.47) * 100, 0) / 100 AS corridor_speed
FROM report GROUP BY 1, 2, 3, 4
