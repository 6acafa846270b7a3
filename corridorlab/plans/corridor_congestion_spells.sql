-- Spells of consecutive quarter-hours with per-lane density at or above 45 per corridor piece.
WITH p AS (
  SELECT scenario, regexp_replace(linkevalsegmentevaluation_simrun, '^\s+|\s+$', '', 'g') AS simrun, timeint,
         string_split(regexp_replace(linkevalsegment, '^\s+|\s+$', '', 'g'), '-') AS parts,
         CAST(linkevalsegment_link_numlanes AS INTEGER) AS numlanes, speed_1020, density_1020
  FROM link_segment_results
), q AS (
  SELECT *, len(parts) = 3 AND regexp_full_match(parts[1], '[0-9]+') AND regexp_full_match(parts[2], '[0-9]+')
            AND regexp_full_match(parts[3], '[0-9]+') AS ok
  FROM p WHERE simrun IN ('AVG')
), v AS (
  SELECT *, CASE WHEN ok THEN TRY_CAST(parts[1] AS INTEGER) END AS link,
         CASE WHEN ok THEN TRY_CAST(parts[2] AS INTEGER) END AS st_pt,
         CASE WHEN ok THEN TRY_CAST(parts[3] AS INTEGER) END AS end_pt
  FROM q
), j AS (
  SELECT v.scenario, v.simrun, l.direction, v.link, CAST(l.link_order AS INTEGER) AS link_order, v.st_pt, v.end_pt,
         l.display_name || ' ' || CAST(v.st_pt AS VARCHAR) || '-' || CAST(v.end_pt AS VARCHAR) || ' ft' AS segment_label,
         il.label AS interval_label, CAST(il.ord AS INTEGER) AS interval_ord, v.speed_1020,
         v.density_1020 / NULLIF(CAST(v.numlanes AS DOUBLE), 0) AS density_by_ln
  FROM v JOIN link_lookup l ON v.link = CAST(l.link AS INTEGER)
  JOIN interval_lookup il ON il.scheme = 'quarter_hour' AND il.timeint = regexp_replace(v.timeint, '^\s+|\s+$', '', 'g')
), c AS (
  SELECT *, interval_ord - dense_rank() OVER (PARTITION BY scenario, simrun, direction, link, st_pt, end_pt
                                              ORDER BY interval_ord) AS spell
  FROM j WHERE density_by_ln >= 45.0
)
SELECT scenario, simrun, direction, link, st_pt, end_pt, link_order, segment_label,
       arg_min(interval_label, interval_ord) AS first_interval, arg_max(interval_label, interval_ord) AS last_interval,
       min(interval_ord) AS first_ord, max(interval_ord) AS last_ord, count(DISTINCT interval_ord) AS intervals,
       max(density_by_ln) AS max_density_by_ln, avg(speed_1020) AS mean_speed
FROM c GROUP BY scenario, simrun, direction, link, st_pt, end_pt, link_order, segment_label, spell
