-- Which numbered runs of each scenario each result source holds.
WITH u AS (
  SELECT DISTINCT scenario, TRY_CAST(regexp_replace(movementevaluation_simrun, '^\s+|\s+$', '', 'g') AS INTEGER) AS run_no, 'movements' AS src FROM movement_results WHERE regexp_full_match(regexp_replace(movementevaluation_simrun, '^\s+|\s+$', '', 'g'), '[0-9]+')
  UNION ALL SELECT DISTINCT scenario, TRY_CAST(regexp_replace(linkevalsegmentevaluation_simrun, '^\s+|\s+$', '', 'g') AS INTEGER) AS run_no, 'link_segments' AS src FROM link_segment_results WHERE regexp_full_match(regexp_replace(linkevalsegmentevaluation_simrun, '^\s+|\s+$', '', 'g'), '[0-9]+')
  UNION ALL SELECT DISTINCT scenario, TRY_CAST(regexp_replace(vehiclenetworkperformancemeasurementevaluation_simrun, '^\s+|\s+$', '', 'g') AS INTEGER) AS run_no, 'network' AS src FROM network_results WHERE regexp_full_match(regexp_replace(vehiclenetworkperformancemeasurementevaluation_simrun, '^\s+|\s+$', '', 'g'), '[0-9]+')
  UNION ALL SELECT DISTINCT scenario, run_no, 'traversals' AS src FROM traversal_records
  UNION ALL SELECT DISTINCT scenario, run_no, 'detections' AS src FROM detector_records
)
SELECT scenario, run_no,
       bool_or(src = 'movements') AS in_movements, bool_or(src = 'link_segments') AS in_link_segments,
       bool_or(src = 'network') AS in_network, bool_or(src = 'traversals') AS in_traversals,
       bool_or(src = 'detections') AS in_detections
FROM u WHERE run_no IS NOT NULL GROUP BY 1, 2
