-- Published value of each registered entity and imputable indicator, years 2022 and 2023.
SELECT e.entity_id, y.period, i.indicator, CAST(trunc({{parse(c.raw)}}) AS BIGINT) AS current
FROM entities e
CROSS JOIN (VALUES (2022), (2023)) y(period)
CROSS JOIN (SELECT indicator FROM classes WHERE class IN ('reach', 'governance', 'finance')) i
LEFT JOIN published_cells c ON c.entity_id = e.entity_id AND c.period = y.period AND c.indicator = i.indicator
