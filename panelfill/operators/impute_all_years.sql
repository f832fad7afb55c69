WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
targets AS (SELECT CAST(range AS INTEGER) AS target FROM range(2019, 2024)),
{{inputs_multi}}, {{imputed_multi}}
SELECT entity_id, target AS period, indicator, CAST(trunc(value) AS BIGINT) AS value,
       CASE WHEN method = 'reported' THEN 'NSI' ELSE 'I' END AS source, method
FROM imputed_multi
