WITH {{entities}}, {{classes}}, {{published_cells}},
lp AS (SELECT year, don_code AS entity_id, regexp_replace(kpicode, '_IP$', '') AS indicator,
              CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END AS posted,
              posted_at
       FROM (SELECT *, row_number() OVER (PARTITION BY year, don_code, kpicode ORDER BY posted_at DESC, post_id DESC) rn
             FROM post_results WHERE status = 200) p WHERE rn = 1)
SELECT lp.year AS period, lp.entity_id, lp.indicator, lp.posted,
       CAST(trunc({{parse(c.raw)}}) AS BIGINT) AS current, lp.posted_at, c.last_landed
FROM lp
LEFT JOIN published_cells c ON c.entity_id = lp.entity_id AND c.period = lp.year AND c.indicator = lp.indicator
WHERE lp.entity_id IN (SELECT entity_id FROM entities)
  AND lp.indicator IN (SELECT indicator FROM classes WHERE class IN ('reach', 'governance', 'finance'))
  AND lp.posted IS DISTINCT FROM CAST(trunc({{parse(c.raw)}}) AS BIGINT)
