-- Publishable integers tagged NSI (reported) or I.
SELECT entity_id, 2023 AS period, indicator, CAST(trunc(value) AS BIGINT) AS value,
       CASE WHEN method = 'reported' THEN 'NSI' ELSE 'I' END AS source, method
FROM imputed
