WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
k AS (SELECT indicator FROM classes),
o AS (SELECT obs.* FROM obs JOIN k USING (indicator) WHERE period BETWEEN 2020 AND 2023),
pairs AS (
  SELECT entity_id, CAST(range AS INTEGER) AS period, TRUE AS in_registry FROM entities, range(2020, 2024)
  UNION ALL
  SELECT DISTINCT o.entity_id, o.period, FALSE FROM o WHERE o.entity_id NOT IN (SELECT entity_id FROM entities))
SELECT p.entity_id, p.period, k.indicator, o.value, p.in_registry
FROM pairs p CROSS JOIN k
LEFT JOIN o ON o.entity_id = p.entity_id AND o.period = p.period AND o.indicator = k.indicator
