WITH r AS (
  SELECT j.value->>'KPI_DON_code' AS entity_id, p.fetched_at, p.page_id, CAST(j.key AS INTEGER) AS pos,
         j.value->>'NSO_DON_name' AS entity_name, j.value->>'NSO_ZON_name' AS zone, j.value->>'iso_3' AS country
  FROM entity_pages p,
       json_each(CASE WHEN p.status = 200 AND json_valid(p.body)
                      THEN CASE WHEN json_type(p.body) = 'ARRAY' THEN p.body END END) j
  WHERE j.type = 'OBJECT' AND j.value->>'KPI_DON_code' IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, fetched_at ORDER BY page_id DESC, pos DESC) rn
                     FROM r) x WHERE rn = 1),
l AS (SELECT entity_id, fetched_at, entity_name, zone, country,
             lag(entity_name) OVER w AS p_name, lag(zone) OVER w AS p_zone, lag(country) OVER w AS p_country,
             lag(fetched_at) OVER w AS p_at
      FROM f WINDOW w AS (PARTITION BY entity_id ORDER BY fetched_at))
SELECT entity_id, fetched_at AS changed_at, 'entity_name' AS field, p_name AS old, entity_name AS new
FROM l WHERE p_at IS NOT NULL AND p_name IS DISTINCT FROM entity_name
UNION ALL
SELECT entity_id, fetched_at, 'zone', p_zone, zone FROM l WHERE p_at IS NOT NULL AND p_zone IS DISTINCT FROM zone
UNION ALL
SELECT entity_id, fetched_at, 'country', p_country, country
FROM l WHERE p_at IS NOT NULL AND p_country IS DISTINCT FROM country
