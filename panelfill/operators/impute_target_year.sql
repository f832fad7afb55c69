WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}
SELECT entity_id, indicator, class, reported, value, method FROM imputed
