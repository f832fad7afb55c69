WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}
SELECT entity_id, period, indicator, value, source, method FROM prepared
