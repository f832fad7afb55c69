WITH r AS ({{query:publish_requests}}),
a AS (SELECT r.kpicode, r.don_code, p.*,
             row_number() OVER (PARTITION BY r.kpicode, r.don_code ORDER BY (p.status IS DISTINCT FROM 200),
               CASE WHEN p.status = 200 THEN epoch_us(p.replied_at) ELSE -epoch_us(p.replied_at) END,
               CASE WHEN p.status = 200 THEN p.reply_id ELSE -p.reply_id END) AS rn,
             count(*) OVER (PARTITION BY r.kpicode, r.don_code) AS n
      FROM r JOIN publish_replies p ON p.kpicode = r.kpicode AND p.don_code = r.don_code AND p.year = r.year)
SELECT r.kpicode, r.year, r.don_code, r.value, r.source,
       CASE WHEN a.n IS NULL THEN 'unanswered' WHEN a.status = 200 THEN 'accepted' ELSE 'refused' END AS outcome,
       coalesce(a.n, 0) AS n_replies, a.status, a.message, a.replied_at
FROM r LEFT JOIN a ON a.kpicode = r.kpicode AND a.don_code = r.don_code AND a.rn = 1
