WITH {{entities}}
SELECT doncode AS entity_id, count(*) AS n_rows, count(DISTINCT (kpi_year, kpi_code)) AS n_cells,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       list_sort(list_distinct(list(CAST(kpi_year AS INTEGER)))) AS years
FROM kpi_values
WHERE endpoint = 'KpiValue' AND doncode IS NOT NULL AND doncode NOT IN (SELECT entity_id FROM entities)
GROUP BY doncode
