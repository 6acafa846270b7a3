-- Travel-time segments in the records that the segment lookup lacks.
SELECT scenario, no, count(*) AS rows, count(DISTINCT (run_no, veh)) AS vehicles
FROM traversal_records
WHERE no IS NULL OR no NOT IN (SELECT CAST(tt_seg_no AS INTEGER) FROM segment_lookup)
GROUP BY 1, 2
