-- Final cells against the published value of 2023.
SELECT f.entity_id, f.indicator, f.value AS new, p.current, f.source,
       f.value IS DISTINCT FROM p.current AS changed, f.method
FROM final f
LEFT JOIN published p ON p.entity_id = f.entity_id AND p.indicator = f.indicator AND p.period = 2023
