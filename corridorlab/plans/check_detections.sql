-- Per scenario, run and detector: rows, invalid entry times, repeated rows, listed stop detector.
SELECT scenario, run_no, measurem, count(*) AS rows,
       count(*) FILTER (WHERE t_entry IS NULL OR t_entry <= 0) AS invalid_entry,
       count(*) - count(DISTINCT (scenario, run_no, measurem, t_entry, t_exit, veh_no, vehicle_type, line, v_mph,
                                  b_ft_s2, occ, pers, t_queue, veh_length_ft)) AS repeated,
       measurem IN (3000, 3001, 3002, 3003, 3004, 3005, 3006, 3007, 3008) AS listed
FROM detector_records GROUP BY 1, 2, 3
