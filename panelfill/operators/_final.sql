-- Prepared cells after the winning override of each cell.
SELECT p.entity_id, p.period, p.indicator,
       CASE WHEN o.entity_id IS NOT NULL THEN o.value ELSE p.value END AS value, p.source,
       CASE WHEN o.entity_id IS NOT NULL THEN 'override' ELSE p.method END AS method
FROM prepared p
LEFT JOIN (SELECT doncode AS entity_id, kpi_code AS indicator, value FROM (
             SELECT *, row_number() OVER (PARTITION BY doncode, kpi_code ORDER BY entered_at DESC, override_id DESC) rn
             FROM manual_overrides WHERE year = 2023) w WHERE rn = 1) o
  ON o.entity_id = p.entity_id AND o.indicator = p.indicator
