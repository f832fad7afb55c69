WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}}, {{published_cells}}, {{published}}, {{diff}}
SELECT indicator || '_IP' AS kpicode, 2023 AS year, entity_id AS don_code, new AS value, source,
       'imputation' AS "user"
FROM diff WHERE changed
