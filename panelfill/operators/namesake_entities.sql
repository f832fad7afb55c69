WITH {{entities}}
SELECT trim(entity_name) AS entity_name, count(*) AS n_entities, list_sort(list(entity_id)) AS entity_ids
FROM entities WHERE entity_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
