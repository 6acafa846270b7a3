-- Node number, from-link and to-link of every distinct movement label.
WITH d AS (
  SELECT DISTINCT movement FROM movement_results
), p AS (
  SELECT movement, TRY_CAST(NULLIF(regexp_extract(movement, '^([0-9]+)', 1), '') AS INTEGER) AS node_no,
         regexp_replace(regexp_extract(movement, '^[^:]*:[^\pL\pN_]?([^@]*)', 1), '^\s+|\s+$', '', 'g') AS raw_from,
         regexp_replace(regexp_extract(movement, '^[^@]*@[^:]*:[^\pL\pN_]?([^@]*)', 1), '^\s+|\s+$', '', 'g') AS to_link FROM d
)
SELECT movement, node_no, CASE WHEN raw_from = '' AND to_link <> '' THEN to_link ELSE raw_from END AS from_link, to_link
FROM p
