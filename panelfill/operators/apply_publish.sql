WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}}, {{published_cells}}, {{published}}, {{diff}}
SELECT p.entity_id, p.period, p.indicator, CASE WHEN d.changed THEN d.new ELSE p.current END AS current
FROM published p
LEFT JOIN diff d ON d.entity_id = p.entity_id AND d.indicator = p.indicator
WHERE p.period = 2023
