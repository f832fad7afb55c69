-- The reported panel over 2019-2023 (all loaded indicators), long.
SELECT p.entity_id, p.period, k.indicator, o.value, p.in_registry
FROM (SELECT entity_id, CAST(range AS INTEGER) AS period, TRUE AS in_registry FROM entities, range(2019, 2024)
      UNION ALL
      SELECT DISTINCT o.entity_id, o.period, FALSE FROM obs o
      WHERE o.period BETWEEN 2019 AND 2023 AND o.indicator IN (SELECT indicator FROM classes)
        AND o.entity_id NOT IN (SELECT entity_id FROM entities)) p
CROSS JOIN (SELECT indicator FROM classes) k
LEFT JOIN obs o ON o.entity_id = p.entity_id AND o.period = p.period AND o.indicator = k.indicator
