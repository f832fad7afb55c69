-- Final 2023 cells more than 10 times above or below the published 2022 value of the cell.
WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}},
     {{published_cells}}, {{published}}, {{diff}}
SELECT d.entity_id, d.indicator, d.method, d.new, p.current AS previous,
       CASE WHEN p.current <> 0 THEN CAST(d.new AS DOUBLE) / CAST(p.current AS DOUBLE) END AS ratio,
       d.changed
FROM diff d
JOIN published p ON p.entity_id = d.entity_id AND p.indicator = d.indicator AND p.period = 2022
WHERE d.new IS NOT NULL AND p.current IS NOT NULL
  AND (abs(CAST(d.new AS DOUBLE)) > abs(CAST(p.current AS DOUBLE)) * 10.0
       OR abs(CAST(p.current AS DOUBLE)) > abs(CAST(d.new AS DOUBLE)) * 10.0)
