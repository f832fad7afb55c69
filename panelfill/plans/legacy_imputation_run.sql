WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}},
     {{published_cells}}, {{published}},
d AS (SELECT f.entity_id, f.indicator, f.value AS new, p.current, f.source,
             f.value IS DISTINCT FROM p.current AS changed
      FROM prepared f
      LEFT JOIN published p ON p.entity_id = f.entity_id AND p.indicator = f.indicator AND p.period = 2023
      WHERE f.indicator IN (SELECT indicator FROM published WHERE period = 2023 AND current IS NOT NULL))
SELECT indicator || '_IP' AS kpicode, 2023 AS year, entity_id AS don_code, new AS value, source,
       'imputation' AS "user"
FROM d WHERE changed
