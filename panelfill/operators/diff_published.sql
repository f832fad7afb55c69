WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}},
     {{published_cells}}, {{published}}, {{diff}}
SELECT entity_id, indicator, new, current, source, changed FROM diff
