WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
ro AS (SELECT * FROM obs WHERE entity_id IN (SELECT entity_id FROM entities)),
g AS (SELECT CAST(y.range AS INTEGER) AS period, i.indicator
      FROM range(2016, 2024) y, (SELECT indicator FROM classes WHERE class IN ('reach', 'governance', 'finance')) i),
n AS (SELECT count(*) AS n_entities FROM entities),
r AS (SELECT period, indicator, count(*) AS n FROM ro WHERE value IS NOT NULL GROUP BY 1, 2),
s AS (SELECT period, count(*) AS n FROM ro WHERE indicator = 'KPI_WasSubmitted' AND value = 1 GROUP BY 1)
SELECT g.period, g.indicator, n.n_entities, coalesce(r.n, 0) AS n_reported, coalesce(s.n, 0) AS n_submitted,
       CASE WHEN n.n_entities > 0 THEN CAST(coalesce(r.n, 0) AS DOUBLE) / n.n_entities END AS share
FROM g CROSS JOIN n
LEFT JOIN r ON r.period = g.period AND r.indicator = g.indicator
LEFT JOIN s ON s.period = g.period
