-- Whole-column filling for target 2023 over 2019-2023: gate, fill, governance re-gate, carry again.
WITH pw AS (
  SELECT p.entity_id, p.period, p.indicator, p.value, c.class
  FROM panel_2019_2023 p JOIN classes c ON c.indicator = p.indicator
  WHERE c.class IN ('reach', 'governance', 'finance')),
flags AS (
  SELECT entity_id,
         max(CASE WHEN indicator = 'KPI_WasSubmitted' THEN CASE WHEN value = 1 THEN 1 WHEN value = 0 THEN 0 END END)
           AS submitted,
         max(CASE WHEN indicator = 'KPI_NSGS_WasSubmitted' THEN CASE WHEN value = 1 THEN 1 WHEN value = 0 THEN 0 END END)
           AS gov_submitted
  FROM obs WHERE period = 2023 GROUP BY 1),
b AS (SELECT pw.*, f.submitted, f.gov_submitted FROM pw LEFT JOIN flags f ON f.entity_id = pw.entity_id),
gate1 AS (SELECT indicator, bool_or(period = 2023 AND value IS NULL AND coalesce(submitted, -1) <> 1) AS open
          FROM b GROUP BY 1),
r AS (SELECT b.*, row_number() OVER (PARTITION BY entity_id, indicator ORDER BY period) AS rn FROM b),
w1 AS (SELECT r.*, coalesce(g.open, FALSE) AS open,
              avg(value) OVER (PARTITION BY entity_id, r.indicator) AS mean,
              sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) OVER wr AS gaps,
              max(CASE WHEN value IS NOT NULL THEN rn END) OVER wr AS last_rn,
              last_value(value IGNORE NULLS) OVER wr AS last_val
       FROM r LEFT JOIN gate1 g ON g.indicator = r.indicator
       WINDOW wr AS (PARTITION BY entity_id, r.indicator ORDER BY period
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s1 AS (SELECT *, CASE WHEN open AND class = 'reach' AND value IS NULL AND gaps <= 3 AND mean IS NOT NULL THEN mean
                      WHEN open AND class IN ('governance', 'finance') AND value IS NULL AND last_rn IS NOT NULL
                           AND rn - last_rn <= 3 THEN last_val
                      ELSE value END AS v1
       FROM w1),
gate2 AS (SELECT indicator,
                 bool_or(period = 2023 AND v1 IS NULL AND coalesce(submitted, -1) = 1
                         AND coalesce(gov_submitted, -1) <> 1) AS reopen
          FROM s1 WHERE class = 'governance' GROUP BY 1),
w2 AS (SELECT s1.*, coalesce(g.reopen, FALSE) AS reopen,
              max(CASE WHEN v1 IS NOT NULL THEN rn END) OVER wr AS last2_rn,
              last_value(v1 IGNORE NULLS) OVER wr AS last2_val
       FROM s1 LEFT JOIN gate2 g ON g.indicator = s1.indicator
       WINDOW wr AS (PARTITION BY entity_id, s1.indicator ORDER BY period
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT entity_id, period, indicator, value AS reported,
       CASE WHEN reopen AND v1 IS NULL AND last2_rn IS NOT NULL AND rn - last2_rn <= 3 THEN last2_val ELSE v1 END
         AS value
FROM w2
