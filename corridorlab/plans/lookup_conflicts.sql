-- Conflicting node types and repeated keys in the analyst lookups.
SELECT 'direction_lookup' AS lookup, 'conflicting_node_type' AS problem, CAST(node_no AS VARCHAR) AS key, count(*) AS rows
FROM direction_lookup GROUP BY node_no
HAVING count(DISTINCT lower(regexp_replace(node_type, '^\s+|\s+$', '', 'g'))) > 1
UNION ALL
SELECT 'direction_lookup', 'duplicate_direction', CAST(node_no AS VARCHAR) || '|' || regexp_replace(movement_direction_unique, '^\s+|\s+$', '', 'g'), count(*)
FROM direction_lookup GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'segment_lookup', 'duplicate_segment_name', regexp_replace(tt_seg_name, '^\s+|\s+$', '', 'g'), count(*)
FROM segment_lookup GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'link_lookup', 'duplicate_link', regexp_replace(CAST(link AS VARCHAR), '^\s+|\s+$', '', 'g'), count(*)
FROM link_lookup GROUP BY 3 HAVING count(*) > 1
