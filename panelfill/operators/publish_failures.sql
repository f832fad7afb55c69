SELECT post_id, log_id, regexp_replace(kpicode, '_IP$', '') AS indicator, don_code AS entity_id, year, status,
       message, posted_at
FROM post_results WHERE status IS DISTINCT FROM 200
