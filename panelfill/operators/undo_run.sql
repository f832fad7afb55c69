-- All that was public before the latest run began, per cell in order of time, against what that run sent last.
WITH run AS (SELECT log_id, (SELECT min(posted_at) FROM post_results p WHERE p.log_id = r.log_id) AS began
             FROM post_results r ORDER BY posted_at DESC, post_id DESC LIMIT 1),
accepted AS (SELECT *, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END AS number
             FROM post_results WHERE status = 200),
own AS (SELECT a.* FROM accepted a JOIN run USING (log_id)
        QUALIFY row_number() OVER (PARTITION BY kpicode, year, don_code ORDER BY posted_at DESC, post_id DESC) = 1),
others AS (SELECT a.* FROM accepted a ANTI JOIN run USING (log_id)),
public AS (
  SELECT kpicode, year, don_code, posted_at AS since, 1 AS is_post, post_id AS tie, number, source FROM others
  UNION ALL
  SELECT kpi_code, CAST(kpi_year AS INTEGER), doncode, fetched_at, 0, -row_id, CAST(trunc({{parse(value)}}) AS BIGINT), 'I'
  FROM kpi_values WHERE endpoint = 'KpiImputedValue' AND value IS NOT NULL AND kpi_code LIKE '%\_IP' ESCAPE '\'
),
before AS (SELECT p.* FROM public p, run WHERE p.since < run.began
           QUALIFY row_number() OVER (PARTITION BY kpicode, year, don_code ORDER BY since DESC, is_post DESC, tie DESC) = 1)
SELECT o.kpicode, o.year, o.don_code, b.number AS value, coalesce(b.source, 'I') AS source, 'imputation' AS user, o.number AS undone
FROM own o LEFT JOIN before b USING (kpicode, year, don_code)
WHERE b.number IS DISTINCT FROM o.number
  AND NOT EXISTS (SELECT 1 FROM others x WHERE x.kpicode = o.kpicode AND x.year = o.year AND x.don_code = o.don_code
                  AND (x.posted_at, x.post_id) > (o.posted_at, o.post_id))
