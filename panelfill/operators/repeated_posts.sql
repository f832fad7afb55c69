SELECT year, don_code, kpicode, count(DISTINCT log_id) AS n_runs, count(DISTINCT trim(coalesce(value, ''))) AS n_values,
       arg_max(value, (posted_at, post_id)) AS last_value, max(posted_at) AS last_posted_at
FROM post_results WHERE status = 200
GROUP BY 1, 2, 3 HAVING count(DISTINCT log_id) >= 2
