-- Pairs of the back-filled cells of consecutive years, 2020-2023 against 2019-2022.
WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
targets AS (SELECT CAST(range AS INTEGER) AS target FROM range(2019, 2024)),
{{inputs_multi}}, {{imputed_multi}},
kinds AS (SELECT entity_id, indicator, target, CAST(trunc(value) AS BIGINT) AS value,
                 CASE WHEN method IN ('mean', 'carry') THEN 'imputed' ELSE method END AS kind FROM imputed_multi)
SELECT n.target AS period, n.indicator, b.kind AS kind_before, n.kind AS kind_now, count(*) AS n_entities,
       CAST(coalesce(sum(b.value), 0) AS DECIMAL(38, 0)) AS total_before, CAST(coalesce(sum(n.value), 0) AS DECIMAL(38, 0)) AS total_now,
       CAST(coalesce(sum(n.value), 0) - coalesce(sum(b.value), 0) AS DECIMAL(38, 0)) AS change
FROM kinds n JOIN kinds b ON b.entity_id = n.entity_id AND b.indicator = n.indicator AND b.target = n.target - 1
GROUP BY 1, 2, 3, 4
