WITH {{entities}}, {{classes}}, {{published_cells}}, {{published}}
SELECT entity_id, period, indicator, current FROM published
