-- Link number, start, end and length of every distinct link-piece label.
WITH d AS (
  SELECT DISTINCT linkevalsegment FROM link_segment_results
), p AS (
  SELECT linkevalsegment, string_split(regexp_replace(linkevalsegment, '^\s+|\s+$', '', 'g'), '-') AS parts FROM d
), q AS (
  SELECT linkevalsegment,
         CASE WHEN len(parts) = 3 AND regexp_full_match(parts[1], '[0-9]+') AND regexp_full_match(parts[2], '[0-9]+')
                   AND regexp_full_match(parts[3], '[0-9]+')
              THEN [TRY_CAST(parts[1] AS INTEGER), TRY_CAST(parts[2] AS INTEGER), TRY_CAST(parts[3] AS INTEGER)] END AS v
  FROM p
), r AS (
  SELECT linkevalsegment, CASE WHEN v[1] IS NOT NULL AND v[2] IS NOT NULL AND v[3] IS NOT NULL THEN v END AS v
  FROM q
)
SELECT linkevalsegment, v[1] AS link, v[2] AS st_pt, v[3] AS end_pt, v[3] - v[2] AS length_ft FROM r
