-- Per zone, year 2016-2023 and imputable indicator: registered entities, reported and published
-- cells and totals (values truncated toward zero), and cells whose two values differ.
WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{published_cells}},
ind AS (SELECT indicator FROM classes WHERE class IN ('reach', 'governance', 'finance')),
grid AS (
  SELECT e.entity_id, e.zone, y.period, i.indicator
  FROM entities e
  CROSS JOIN (VALUES (2016), (2017), (2018), (2019), (2020), (2021), (2022), (2023)) y(period)
  CROSS JOIN ind i),
pub AS (SELECT entity_id, period, indicator, TRY_CAST(trunc({{parse(raw)}}) AS BIGINT) AS published
        FROM published_cells),
joined AS (
  SELECT g.zone, g.period, g.indicator, TRY_CAST(trunc(o.value) AS BIGINT) AS reported, p.published
  FROM grid g
  LEFT JOIN obs o ON o.entity_id = g.entity_id AND o.period = g.period AND o.indicator = g.indicator
  LEFT JOIN pub p ON p.entity_id = g.entity_id AND p.period = g.period AND p.indicator = g.indicator)
SELECT zone, period, indicator, count(*) AS n_entities,
       count(reported) AS n_reported, CAST(coalesce(sum(reported), 0) AS BIGINT) AS reported_total,
       count(published) AS n_published, CAST(coalesce(sum(published), 0) AS BIGINT) AS published_total,
       CAST(coalesce(sum(published), 0) - coalesce(sum(reported), 0) AS BIGINT) AS difference,
       count(*) FILTER (WHERE reported IS DISTINCT FROM published) AS n_mismatch
FROM joined
GROUP BY 1, 2, 3
