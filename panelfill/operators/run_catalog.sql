WITH logged AS ({{query:read_audit_logs}}),
lines AS (SELECT log_id, file_name, list_filter(string_split_regex(content, '\r?\n'), lambda l: trim(l) <> '') AS ls
          FROM run_logs),
cat AS (SELECT log_id, file_name,
               CASE WHEN len(ls) = 0 OR (len(ls) = 1 AND trim(ls[1]) = '""') THEN 'empty'
                    WHEN trim(ls[1]) = ',0,1,2' THEN 'indexed'
                    WHEN trim(ls[1]) = ',0' THEN 'vertical' ELSE 'headerless' END AS layout
        FROM lines),
n AS (SELECT log_id, count(*) AS n_logged FROM logged GROUP BY 1),
s AS (SELECT log_id, count(*) AS n_sent, count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS n_failed,
             min(posted_at) AS first_post, max(posted_at) AS last_post
      FROM post_results GROUP BY 1)
SELECT c.log_id, CAST(regexp_extract(c.file_name, 'imputed_values_([0-9]+)_', 1) AS INTEGER) AS year,
       strptime(regexp_extract(c.file_name, '_([0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2})\.csv', 1),
                '%d_%m_%Y_%H_%M_%S') AS run_ts,
       c.layout, coalesce(n.n_logged, 0) AS n_logged, coalesce(s.n_sent, 0) AS n_sent,
       coalesce(s.n_failed, 0) AS n_failed, s.first_post, s.last_post
FROM cat c LEFT JOIN n USING (log_id) LEFT JOIN s USING (log_id)
