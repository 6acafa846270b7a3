-- Control type of each node from its first lookup row and its delay scale.
WITH x AS (SELECT 1), nt AS (
  SELECT CAST(node_no AS INTEGER) AS node_no,
         first(lower(regexp_replace(node_type, '\s', '', 'g')) ORDER BY row_order) AS node_type,
         count(DISTINCT lower(regexp_replace(node_type, '\s', '', 'g'))) AS distinct_types
  FROM direction_lookup GROUP BY 1
), ns AS (
  SELECT *, CASE node_type WHEN 'signalized' THEN 'signalized' WHEN 'twsc' THEN 'twsc' END AS scale FROM nt
)
SELECT node_no, node_type, scale, distinct_types FROM ns
