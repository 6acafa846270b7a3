-- Per scenario and run: passages in and out of the study intervals, on unmapped segments, of unclassified types.
WITH b AS (
  SELECT lo, hi FROM interval_lookup WHERE scheme = 'quarter_hour'
), f AS (
  SELECT r.scenario, r.run_no,
         EXISTS (SELECT 1 FROM b WHERE r.time >= b.lo AND r.time < b.hi) AS inside,
         NOT EXISTS (SELECT 1 FROM segment_lookup s WHERE CAST(s.tt_seg_no AS INTEGER) = r.no) AS unmapped,
         NOT EXISTS (SELECT 1 FROM vehicle_class_lookup c
                     WHERE c.purpose = 'travel_time' AND CAST(c.veh_type AS INTEGER) = r.veh_type) AS unclassified
  FROM traversal_records r
)
SELECT scenario, run_no, count(*) AS rows,
       count(*) FILTER (WHERE inside) AS in_intervals,
       count(*) FILTER (WHERE NOT inside) AS outside_intervals,
       count(*) FILTER (WHERE unmapped) AS unmapped_segment,
       count(*) FILTER (WHERE unclassified) AS unclassified
FROM f GROUP BY 1, 2
