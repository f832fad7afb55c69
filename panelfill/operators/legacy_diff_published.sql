WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}},
     {{published_cells}}, {{published}}, {{diff}}
SELECT entity_id, indicator, new, current, source,
       changed OR (method = 'override' AND new IS NULL) AS changed
FROM diff
WHERE indicator IN (SELECT indicator FROM published WHERE period = 2023 AND current IS NOT NULL)
