WITH logged AS (SELECT DISTINCT log_id, entity_id, indicator FROM ({{query:read_audit_logs}}) l),
sent AS (SELECT log_id, don_code AS entity_id, kpicode AS indicator, status FROM post_results)
SELECT l.log_id, l.entity_id, l.indicator, 'logged_not_sent' AS kind
FROM logged l
WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.log_id = l.log_id AND s.entity_id = l.entity_id
                                        AND s.indicator = l.indicator)
UNION
SELECT s.log_id, s.entity_id, s.indicator, 'sent_not_logged'
FROM sent s
WHERE s.status = 200
  AND NOT EXISTS (SELECT 1 FROM logged l WHERE s.log_id = l.log_id AND s.entity_id = l.entity_id
                                          AND s.indicator = l.indicator)
