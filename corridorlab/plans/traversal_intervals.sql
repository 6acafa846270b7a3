-- Every passage with its quarter-hour interval, null outside all intervals.
SELECT t.scenario, t.run_no, t.time, t.no, t.veh, t.veh_type, t.trav, t.delay, t.dist,
       i.timeint, i.label AS interval_label, CAST(i.ord AS INTEGER) AS interval_ord
FROM traversal_records t
LEFT JOIN interval_lookup i ON i.scheme = 'quarter_hour' AND t.time >= i.lo AND t.time < i.hi
