-- Passage rows that occur more than once, with their number of copies.
SELECT scenario, run_no, time, no, veh, veh_type, trav, delay, dist, count(*) AS copies
FROM traversal_records
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
HAVING count(*) > 1
