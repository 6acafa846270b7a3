WITH passages AS (
    SELECT DISTINCT scenario, run_no, veh, veh_type, "time", no, trav
    FROM traversal_records
    WHERE no IN (SELECT tt_seg_no FROM segment_lookup)
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY scenario, run_no, veh ORDER BY "time", no) AS from_start,
        row_number() OVER (PARTITION BY scenario, run_no, veh ORDER BY "time" DESC, no) AS from_end
    FROM passages
),
trips AS (
    SELECT scenario, run_no, veh,
        max("time") FILTER (from_start = 1) AS started,
        max(veh_type) FILTER (from_start = 1) AS veh_type,
        max(no) FILTER (from_start = 1) AS from_seg,
        max(no) FILTER (from_end = 1) AS to_seg,
        sum(trav) AS trav
    FROM ranked
    GROUP BY ALL
),
runs AS (
    SELECT scenario, count(DISTINCT run_no) AS runs FROM traversal_records GROUP BY scenario
),
classes AS (
    SELECT DISTINCT veh_cls_res, veh_type FROM vehicle_class_lookup WHERE purpose = 'travel_time'
)
SELECT t.scenario, i.timeint, c.veh_cls_res, t.from_seg, t.to_seg,
    count(*) AS trips,
    count(*) / any_value(r.runs) AS trips_per_run,
    avg(t.trav) AS mean_trav
FROM trips t
JOIN interval_lookup i ON i.scheme = 'hourly' AND t.started >= i.lo AND t.started < i.hi
JOIN classes c ON c.veh_type = t.veh_type
JOIN runs r ON r.scenario = t.scenario
GROUP BY ALL
