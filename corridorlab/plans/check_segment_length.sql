-- Corridor pieces whose start is not a multiple of 1000 ft.
WITH profile AS (
WITH p AS (
  SELECT scenario, regexp_replace(linkevalsegmentevaluation_simrun, '^\s+|\s+$', '', 'g') AS simrun, timeint,
         string_split(regexp_replace(linkevalsegment, '^\s+|\s+$', '', 'g'), '-') AS parts,
         CAST(linkevalsegment_link_numlanes AS INTEGER) AS numlanes,
         speed_1020, density_1020, volume_1020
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
  SELECT v.*, l.direction, CAST(l.link_order AS INTEGER) AS link_order, l.display_name,
         (v.end_pt - v.st_pt) / 5280.0 AS length_mi
  FROM v JOIN link_lookup l ON v.link = CAST(l.link AS INTEGER)
)
SELECT j.scenario, j.simrun, j.timeint, il.label AS interval_label, CAST(il.ord AS INTEGER) AS interval_ord,
       j.direction, j.link, j.link_order, j.display_name, j.st_pt, j.end_pt, j.length_mi,
       sum(j.length_mi) OVER (PARTITION BY j.scenario, j.simrun, j.timeint, j.direction
                              ORDER BY j.link_order, j.st_pt, j.end_pt, j.link
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_offset_mi,
       j.display_name || ' ' || CAST(j.st_pt AS VARCHAR) || '-' || CAST(j.end_pt AS VARCHAR) || ' ft' AS segment_label,
       j.numlanes, j.speed_1020, j.density_1020,
       j.density_1020 / NULLIF(CAST(j.numlanes AS DOUBLE), 0) AS density_by_ln, j.volume_1020
FROM j LEFT JOIN interval_lookup il ON il.scheme = 'quarter_hour' AND il.timeint = regexp_replace(j.timeint, '^\s+|\s+$', '', 'g')
)
SELECT link, st_pt, end_pt, count(*) AS rows FROM profile
WHERE st_pt IS NULL OR st_pt % 1000 <> 0 GROUP BY 1, 2, 3
