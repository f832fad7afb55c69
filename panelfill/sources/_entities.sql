-- The registry: one current record per entity code from usable pages.
SELECT entity_id, entity_name, zone, country FROM (
  SELECT j.value->>'KPI_DON_code' AS entity_id, j.value->>'NSO_DON_name' AS entity_name,
         j.value->>'NSO_ZON_name' AS zone, j.value->>'iso_3' AS country,
         row_number() OVER (PARTITION BY j.value->>'KPI_DON_code'
                            ORDER BY p.fetched_at DESC, p.page_id DESC, CAST(j.key AS INTEGER) DESC) AS rn
  FROM entity_pages p,
       json_each(CASE WHEN p.status = 200 AND json_valid(p.body)
                      THEN CASE WHEN json_type(p.body) = 'ARRAY' THEN p.body END END) j
  WHERE j.type = 'OBJECT' AND j.value->>'KPI_DON_code' IS NOT NULL) r
WHERE rn = 1
