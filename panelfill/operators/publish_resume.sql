WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}}, {{published_cells}}, {{published}}, {{diff}},
runs AS (SELECT log_id, min(posted_at) AS s, max(posted_at) AS e FROM post_results GROUP BY log_id),
start AS (SELECT arg_max(s, e) AS s FROM runs),
req AS (SELECT indicator || '_IP' AS kpicode, 2023 AS year, entity_id AS don_code, new AS value, source,
               'imputation' AS "user" FROM diff WHERE changed)
SELECT * FROM req r
WHERE NOT EXISTS (
  SELECT 1 FROM post_results p, start
  WHERE p.status = 200 AND p.posted_at >= start.s AND p.kpicode = r.kpicode AND p.year = r.year
    AND p.don_code = r.don_code AND trim(p.value) = coalesce(CAST(r.value AS VARCHAR), ''))
