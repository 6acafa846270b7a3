-- Each bus's earliest valid stop detection and its passenger count.
WITH fd AS (
  SELECT scenario, run_no, veh_no,
         CAST(first(measurem ORDER BY t_entry, measurem, pers NULLS LAST) AS INTEGER) AS measurem,
         CAST(first(t_entry ORDER BY t_entry, measurem, pers NULLS LAST) AS DOUBLE) AS t_entry,
         CAST(first(pers ORDER BY t_entry, measurem, pers NULLS LAST) AS DOUBLE) AS pers
  FROM detector_records
  WHERE measurem IN (3000, 3001, 3002, 3003, 3004, 3005, 3006, 3007, 3008) AND t_entry > 0 AND vehicle_type >= 300
  GROUP BY 1, 2, 3
)
SELECT * FROM fd
