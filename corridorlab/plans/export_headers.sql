-- Header fields of each export file with their normalized names.
WITH latest AS (
  SELECT file_name AS lf, max(arrived_at) AS la FROM export_lines GROUP BY 1
), c AS (
  SELECT e.file_name, e.line_no, e.line, e.arrived_at,
         lower(regexp_extract(regexp_extract(e.file_name, '[^/]*$'), '\.([^.]*)$', 1)) AS kind,
         split_part(regexp_replace(e.line, '\r$', ''), '*', 1) AS body
  FROM export_lines e JOIN latest ON e.file_name = latest.lf AND e.arrived_at = latest.la
), f AS (
  SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') = '' AS blank,
         list_transform(string_split(body, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS parts
  FROM c
), g AS (
  SELECT *, CASE WHEN len(parts) > 0 AND parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS fields
  FROM f
), h AS (
  SELECT file_name AS hf, min(line_no) AS header_line_no FROM g
  WHERE NOT blank AND ((kind = 'att' AND starts_with(body, '$') AND contains(body, ';'))
                       OR (kind IN ('rsr', 'mer') AND len(fields) > 5))
  GROUP BY 1
), hdr AS (
  SELECT h.hf, g.kind AS hk, h.header_line_no, g.fields AS raw_names
  FROM h JOIN g ON g.file_name = h.hf AND g.line_no = h.header_line_no
), d AS (
  SELECT g.*, hdr.header_line_no, hdr.raw_names FROM g JOIN hdr ON g.file_name = hdr.hf
  WHERE NOT g.blank AND g.line_no > hdr.header_line_no
), x AS (
  SELECT hf AS file_name, unnest(range(1, len(raw_names) + 1)) AS position, unnest(raw_names) AS raw_name FROM hdr
)
SELECT file_name, CAST(position AS INTEGER) AS position, raw_name, lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_name, '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '[$).]', '', 'g'), '[:\\(]', '_', 'g'), '^\s+|\s+$', '', 'g')) AS column_name FROM x
