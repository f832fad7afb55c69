WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
k AS (SELECT indicator FROM classes),
m AS (SELECT indicator FROM classes WHERE class = 'metadata'),
o AS (SELECT obs.* FROM obs JOIN k USING (indicator) WHERE period BETWEEN 2020 AND 2023),
pairs AS (
  SELECT entity_id, CAST(range AS INTEGER) AS period FROM entities, range(2020, 2024)
  UNION
  SELECT o.entity_id, o.period FROM o),
t AS (SELECT m.indicator, p.period, o.raw, o.value
      FROM pairs p CROSS JOIN m
      LEFT JOIN o ON o.entity_id = p.entity_id AND o.period = p.period AND o.indicator = m.indicator)
SELECT indicator, period,
       count(*) FILTER (WHERE CASE WHEN indicator LIKE '%Date%' THEN raw IS NOT NULL ELSE value = 1 END) AS n_true,
       count(*) FILTER (WHERE indicator NOT LIKE '%Date%' AND value = 0) AS n_false,
       count(*) FILTER (WHERE raw IS NULL) AS n_missing
FROM t GROUP BY 1, 2
