WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}},
     {{published_cells}}, {{published}}, {{diff}}
SELECT d.entity_id, d.indicator, d.new, d.current,
       CASE WHEN d.new IS NOT NULL AND d.current IS NOT NULL THEN d.new - d.current
            WHEN d.new IS NULL THEN -d.current ELSE d.new END AS delta,
       p.current AS previous
FROM diff d
LEFT JOIN published p ON p.entity_id = d.entity_id AND p.indicator = d.indicator AND p.period = 2022
WHERE d.changed
