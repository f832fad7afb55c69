WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
y AS (SELECT e.entity_id, CAST(r.range AS INTEGER) AS period,
             max(CASE WHEN o.value IS NOT NULL THEN 1 ELSE 0 END) AS has_value
      FROM entities e CROSS JOIN range(2016, 2024) r
      LEFT JOIN obs o ON o.entity_id = e.entity_id AND o.period = r.range
           AND o.indicator IN (SELECT indicator FROM classes WHERE class IN ('reach', 'governance', 'finance'))
      GROUP BY 1, 2)
SELECT entity_id, CAST(sum(has_value) AS BIGINT) AS n_years_reported, max(period) FILTER (WHERE has_value = 1) AS last_reported,
       CAST(coalesce(2023 - max(period) FILTER (WHERE has_value = 1), count(*)) AS INTEGER) AS silent_years
FROM y GROUP BY 1
