WITH {{entities}}
SELECT entity_id, entity_name, zone, country FROM entities
