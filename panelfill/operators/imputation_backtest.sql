-- Estimates for every reported cell of 2019-2023 from the three years before it.
WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
imputable AS (SELECT indicator, class FROM classes WHERE class <> 'metadata'),
known AS (
  SELECT o.* , i.class FROM obs o JOIN imputable i USING (indicator) SEMI JOIN entities USING (entity_id)
  WHERE o.value IS NOT NULL
),
tests AS (
  SELECT a.entity_id, a.period, a.indicator, any_value(a.value) AS actual,
         CASE any_value(a.class) WHEN 'reach' THEN avg(b.value) ELSE arg_max(b.value, b.period) END AS estimate
  FROM known a LEFT JOIN known b ON b.entity_id = a.entity_id AND b.indicator = a.indicator
       AND b.period BETWEEN a.period - 3 AND a.period - 1
  WHERE a.period BETWEEN 2019 AND 2023 GROUP BY 1, 2, 3
)
SELECT CAST(p.period AS INTEGER) AS period, i.indicator, count(t.actual) AS n_reported, count(t.estimate) AS n_tested,
       coalesce(sum(t.actual) FILTER (WHERE t.estimate IS NOT NULL), 0.0) AS actual_total,
       coalesce(sum(t.estimate), 0.0) AS estimate_total, avg(abs(t.estimate - t.actual)) AS mean_error,
       median(abs(t.estimate - t.actual) / abs(t.actual) * 100) FILTER (WHERE t.actual <> 0) AS median_percent
FROM range(2019, 2024) p(period) CROSS JOIN imputable i
LEFT JOIN tests t ON t.period = p.period AND t.indicator = i.indicator
GROUP BY 1, 2
