WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}},
o AS (SELECT doncode AS entity_id, kpi_code AS indicator, value, override_id, entered_at,
             count(*) OVER (PARTITION BY doncode, kpi_code) AS n_overrides,
             row_number() OVER (PARTITION BY doncode, kpi_code ORDER BY entered_at DESC, override_id DESC) AS rn
      FROM manual_overrides WHERE year = 2023)
SELECT p.entity_id, p.indicator, p.value AS old, o.value AS new, o.value - p.value AS difference,
       o.override_id, o.entered_at, o.n_overrides
FROM prepared p JOIN o ON o.entity_id = p.entity_id AND o.indicator = p.indicator AND o.rn = 1
