-- One row per vehicle and run over all its passages.
SELECT scenario, run_no, veh, min(veh_type) AS veh_type, count(DISTINCT veh_type) AS types,
       count(*) AS passages, count(DISTINCT no) AS segments, min(time) AS first_time, max(time) AS last_time,
       sum(trav) AS total_trav, sum(delay) AS total_delay
FROM traversal_records GROUP BY 1, 2, 3
