WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
targets AS (SELECT * FROM (VALUES (2023)) v(target)),
{{inputs_multi}}, {{imputed_multi}}
SELECT entity_id, indicator, class, value, carry_period AS from_period, target - carry_period AS age
FROM imputed_multi WHERE method = 'carry'
