WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{panel_2019_2023}}, {{whole_column}}
SELECT indicator || '_IP' AS kpicode, 2023 AS year, entity_id AS don_code, CAST(trunc(value) AS BIGINT) AS value,
       CASE WHEN reported IS NOT NULL THEN 'NSI' ELSE 'I' END AS source, 'imputation' AS "user"
FROM whole_column
WHERE period = 2023 AND entity_id IN (SELECT entity_id FROM entities)
