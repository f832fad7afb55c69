WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}}, {{published_cells}}, {{published}}, {{diff}}
SELECT 'changed' AS mode, count(*) AS requests, count(*) * 0.5 / 60 AS minutes FROM diff WHERE changed
UNION ALL
SELECT 'all', (SELECT count(*) FROM classes WHERE class IN ('reach', 'governance', 'finance'))
              * (SELECT count(DISTINCT entity_id) FROM entities),
       (SELECT count(*) FROM classes WHERE class IN ('reach', 'governance', 'finance'))
              * (SELECT count(DISTINCT entity_id) FROM entities) * 0.5 / 60
