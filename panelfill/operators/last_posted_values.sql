SELECT year, don_code AS entity_id, regexp_replace(kpicode, '_IP$', '') AS indicator,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS BIGINT) END AS value,
       log_id, posted_at
FROM (SELECT *, row_number() OVER (PARTITION BY year, don_code, kpicode ORDER BY posted_at DESC, post_id DESC) rn
      FROM post_results WHERE status = 200) p
WHERE rn = 1
