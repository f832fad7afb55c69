WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}}
SELECT entity_id, period, indicator, value, source, method FROM final
