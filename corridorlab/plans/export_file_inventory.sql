-- One row per delivered export file: kind, run, deliveries, lines and rows made.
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
), p_rsr AS (
  SELECT file_name, line_no, line AS raw_line, fields, raw_names,
         coalesce(list_position(raw_names, 'Time'), 0) AS p_time,
         coalesce(list_position(raw_names, 'No.'), 0) AS p_no,
         coalesce(list_position(raw_names, 'Veh'), 0) AS p_veh,
         coalesce(list_position(raw_names, 'VehType'), 0) AS p_veh_type,
         coalesce(list_position(raw_names, 'Trav.'), 0) AS p_trav,
         coalesce(list_position(raw_names, 'Delay.'), 0) AS p_delay,
         coalesce(list_position(raw_names, 'Dist'), 0) AS p_dist
  FROM d WHERE kind = 'rsr'
), v_rsr AS (
  SELECT *,
         CASE WHEN p_time > 0 THEN fields[p_time] END AS v_time,
         CASE WHEN p_no > 0 THEN fields[p_no] END AS v_no,
         CASE WHEN p_veh > 0 THEN fields[p_veh] END AS v_veh,
         CASE WHEN p_veh_type > 0 THEN fields[p_veh_type] END AS v_veh_type,
         CASE WHEN p_trav > 0 THEN fields[p_trav] END AS v_trav,
         CASE WHEN p_delay > 0 THEN fields[p_delay] END AS v_delay,
         CASE WHEN p_dist > 0 THEN fields[p_dist] END AS v_dist
  FROM p_rsr
), r_rsr AS (
  SELECT *, len(fields) = len(raw_names)
         AND len(list_filter(fields, lambda x: NOT (x = '' OR regexp_full_match(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))) = 0
         AND (v_time IS NULL OR v_time = '' OR (regexp_full_match(v_time, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_time AS DOUBLE) IS NOT NULL))
         AND (v_no IS NULL OR v_no = '' OR (regexp_full_match(v_no, '^[+-]?[0-9]+$') AND TRY_CAST(v_no AS INTEGER) IS NOT NULL))
         AND (v_veh IS NULL OR v_veh = '' OR (regexp_full_match(v_veh, '^[+-]?[0-9]+$') AND TRY_CAST(v_veh AS BIGINT) IS NOT NULL))
         AND (v_veh_type IS NULL OR v_veh_type = '' OR (regexp_full_match(v_veh_type, '^[+-]?[0-9]+$') AND TRY_CAST(v_veh_type AS INTEGER) IS NOT NULL))
         AND (v_trav IS NULL OR v_trav = '' OR (regexp_full_match(v_trav, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_trav AS DOUBLE) IS NOT NULL))
         AND (v_delay IS NULL OR v_delay = '' OR (regexp_full_match(v_delay, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_delay AS DOUBLE) IS NOT NULL))
         AND (v_dist IS NULL OR v_dist = '' OR (regexp_full_match(v_dist, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_dist AS DOUBLE) IS NOT NULL)) AS valid
  FROM v_rsr
), t_rsr AS (
  SELECT file_name, line_no, raw_line, valid, TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), '_([0-9]+)\.[^.]*$', 1), '') AS INTEGER) AS run_no,
       CASE WHEN regexp_full_match(v_time, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_time AS DOUBLE) END AS time,
       CASE WHEN regexp_full_match(v_no, '^[+-]?[0-9]+$') THEN TRY_CAST(v_no AS INTEGER) END AS no,
       CASE WHEN regexp_full_match(v_veh, '^[+-]?[0-9]+$') THEN TRY_CAST(v_veh AS BIGINT) END AS veh,
       CASE WHEN regexp_full_match(v_veh_type, '^[+-]?[0-9]+$') THEN TRY_CAST(v_veh_type AS INTEGER) END AS veh_type,
       CASE WHEN regexp_full_match(v_trav, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_trav AS DOUBLE) END AS trav,
       CASE WHEN regexp_full_match(v_delay, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_delay AS DOUBLE) END AS delay,
       CASE WHEN regexp_full_match(v_dist, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_dist AS DOUBLE) END AS dist
  FROM r_rsr
), p_mer AS (
  SELECT file_name, line_no, line AS raw_line, fields, raw_names,
         coalesce(list_position(raw_names, 'Measurem.'), 0) AS p_measurem,
         coalesce(list_position(raw_names, 't(Entry)'), 0) AS p_t_entry,
         coalesce(list_position(raw_names, 't(Exit)'), 0) AS p_t_exit,
         coalesce(list_position(raw_names, 'VehNo'), 0) AS p_veh_no,
         coalesce(list_position(raw_names, 'Vehicle type'), 0) AS p_vehicle_type,
         coalesce(list_position(raw_names, 'Line'), 0) AS p_line,
         coalesce(list_position(raw_names, 'v[mph]'), 0) AS p_v_mph,
         coalesce(list_position(raw_names, 'b[ft/s2]'), 0) AS p_b_ft_s2,
         coalesce(list_position(raw_names, 'Occ'), 0) AS p_occ,
         coalesce(list_position(raw_names, 'Pers'), 0) AS p_pers,
         coalesce(list_position(raw_names, 'tQueue'), 0) AS p_t_queue,
         coalesce(list_position(raw_names, 'VehLength[ft]'), 0) AS p_veh_length_ft
  FROM d WHERE kind = 'mer'
), v_mer AS (
  SELECT *,
         CASE WHEN p_measurem > 0 THEN fields[p_measurem] END AS v_measurem,
         CASE WHEN p_t_entry > 0 THEN fields[p_t_entry] END AS v_t_entry,
         CASE WHEN p_t_exit > 0 THEN fields[p_t_exit] END AS v_t_exit,
         CASE WHEN p_veh_no > 0 THEN fields[p_veh_no] END AS v_veh_no,
         CASE WHEN p_vehicle_type > 0 THEN fields[p_vehicle_type] END AS v_vehicle_type,
         CASE WHEN p_line > 0 THEN fields[p_line] END AS v_line,
         CASE WHEN p_v_mph > 0 THEN fields[p_v_mph] END AS v_v_mph,
         CASE WHEN p_b_ft_s2 > 0 THEN fields[p_b_ft_s2] END AS v_b_ft_s2,
         CASE WHEN p_occ > 0 THEN fields[p_occ] END AS v_occ,
         CASE WHEN p_pers > 0 THEN fields[p_pers] END AS v_pers,
         CASE WHEN p_t_queue > 0 THEN fields[p_t_queue] END AS v_t_queue,
         CASE WHEN p_veh_length_ft > 0 THEN fields[p_veh_length_ft] END AS v_veh_length_ft
  FROM p_mer
), r_mer AS (
  SELECT *, len(fields) = len(raw_names)
         AND len(list_filter(fields, lambda x: NOT (x = '' OR regexp_full_match(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')))) = 0
         AND (v_measurem IS NULL OR v_measurem = '' OR (regexp_full_match(v_measurem, '^[+-]?[0-9]+$') AND TRY_CAST(v_measurem AS INTEGER) IS NOT NULL))
         AND (v_t_entry IS NULL OR v_t_entry = '' OR (regexp_full_match(v_t_entry, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_t_entry AS DOUBLE) IS NOT NULL))
         AND (v_t_exit IS NULL OR v_t_exit = '' OR (regexp_full_match(v_t_exit, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_t_exit AS DOUBLE) IS NOT NULL))
         AND (v_veh_no IS NULL OR v_veh_no = '' OR (regexp_full_match(v_veh_no, '^[+-]?[0-9]+$') AND TRY_CAST(v_veh_no AS BIGINT) IS NOT NULL))
         AND (v_vehicle_type IS NULL OR v_vehicle_type = '' OR (regexp_full_match(v_vehicle_type, '^[+-]?[0-9]+$') AND TRY_CAST(v_vehicle_type AS INTEGER) IS NOT NULL))
         AND (v_line IS NULL OR v_line = '' OR (regexp_full_match(v_line, '^[+-]?[0-9]+$') AND TRY_CAST(v_line AS INTEGER) IS NOT NULL))
         AND (v_v_mph IS NULL OR v_v_mph = '' OR (regexp_full_match(v_v_mph, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_v_mph AS DOUBLE) IS NOT NULL))
         AND (v_b_ft_s2 IS NULL OR v_b_ft_s2 = '' OR (regexp_full_match(v_b_ft_s2, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_b_ft_s2 AS DOUBLE) IS NOT NULL))
         AND (v_occ IS NULL OR v_occ = '' OR (regexp_full_match(v_occ, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_occ AS DOUBLE) IS NOT NULL))
         AND (v_pers IS NULL OR v_pers = '' OR (regexp_full_match(v_pers, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_pers AS DOUBLE) IS NOT NULL))
         AND (v_t_queue IS NULL OR v_t_queue = '' OR (regexp_full_match(v_t_queue, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_t_queue AS DOUBLE) IS NOT NULL))
         AND (v_veh_length_ft IS NULL OR v_veh_length_ft = '' OR (regexp_full_match(v_veh_length_ft, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(v_veh_length_ft AS DOUBLE) IS NOT NULL)) AS valid
  FROM v_mer
), t_mer AS (
  SELECT file_name, line_no, raw_line, valid, TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_name, '[^/]*$'), '_([0-9]+)\.[^.]*$', 1), '') AS INTEGER) AS run_no,
       CASE WHEN regexp_full_match(v_measurem, '^[+-]?[0-9]+$') THEN TRY_CAST(v_measurem AS INTEGER) END AS measurem,
       CASE WHEN regexp_full_match(v_t_entry, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_t_entry AS DOUBLE) END AS t_entry,
       CASE WHEN regexp_full_match(v_t_exit, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_t_exit AS DOUBLE) END AS t_exit,
       CASE WHEN regexp_full_match(v_veh_no, '^[+-]?[0-9]+$') THEN TRY_CAST(v_veh_no AS BIGINT) END AS veh_no,
       CASE WHEN regexp_full_match(v_vehicle_type, '^[+-]?[0-9]+$') THEN TRY_CAST(v_vehicle_type AS INTEGER) END AS vehicle_type,
       CASE WHEN regexp_full_match(v_line, '^[+-]?[0-9]+$') THEN TRY_CAST(v_line AS INTEGER) END AS line,
       CASE WHEN regexp_full_match(v_v_mph, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_v_mph AS DOUBLE) END AS v_mph,
       CASE WHEN regexp_full_match(v_b_ft_s2, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_b_ft_s2 AS DOUBLE) END AS b_ft_s2,
       CASE WHEN regexp_full_match(v_occ, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_occ AS DOUBLE) END AS occ,
       CASE WHEN regexp_full_match(v_pers, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_pers AS DOUBLE) END AS pers,
       CASE WHEN regexp_full_match(v_t_queue, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_t_queue AS DOUBLE) END AS t_queue,
       CASE WHEN regexp_full_match(v_veh_length_ft, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(v_veh_length_ft AS DOUBLE) END AS veh_length_ft
  FROM r_mer
), per_delivery AS (
  SELECT file_name, arrived_at, count(*) AS n FROM export_lines GROUP BY 1, 2
), files AS (
  SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
         arg_max(n, arrived_at) AS lines
  FROM per_delivery GROUP BY 1
), produced AS (
  SELECT file_name, count(*) AS data_rows FROM (
    SELECT file_name FROM d WHERE kind = 'att'
    UNION ALL SELECT file_name FROM t_rsr WHERE valid
    UNION ALL SELECT file_name FROM t_mer WHERE valid
  ) GROUP BY 1
), k AS (
  SELECT files.*, lower(regexp_extract(regexp_extract(files.file_name, '[^/]*$'), '\.([^.]*)$', 1)) AS kind FROM files
)
SELECT k.file_name, k.kind,
       CASE WHEN k.kind IN ('rsr', 'mer') THEN TRY_CAST(NULLIF(regexp_extract(regexp_extract(k.file_name, '[^/]*$'), '_([0-9]+)\.[^.]*$', 1), '') AS INTEGER) END AS run_no,
       k.deliveries, k.first_arrived_at, k.last_arrived_at, k.lines, coalesce(p.data_rows, 0) AS data_rows
FROM k LEFT JOIN produced p ON p.file_name = k.file_name
