-- The landed publication before each cell's first number, and the start of the run of equal values it belongs to.
WITH {{entities}}, {{classes}},
history AS ({{query:published_history}}),
numbers AS (
  SELECT doncode AS entity_id, kpi_code AS indicator, CAST(kpi_year AS INTEGER) AS period, fetched_at, row_id, value, {{parse(value)}} AS number
  FROM kpi_values WHERE endpoint = 'KpiValue' AND value IS NOT NULL
),
reports AS (
  SELECT entity_id, indicator, period, min(fetched_at) FILTER (WHERE number IS NOT NULL) AS first_reported,
         first(number ORDER BY fetched_at DESC, row_id) AS reported
  FROM numbers GROUP BY 1, 2, 3
)
SELECT r.entity_id, r.indicator, r.period, h.value AS estimate, h.valid_from AS published_from, r.first_reported, r.reported,
       h.value - r.reported AS error
FROM reports r SEMI JOIN entities USING (entity_id)
SEMI JOIN (SELECT indicator FROM classes WHERE class <> 'metadata') c USING (indicator)
ASOF JOIN history h ON h.entity_id = r.entity_id AND h.indicator = r.indicator AND h.period = r.period AND r.first_reported > h.valid_from
WHERE h.value IS NOT NULL AND r.reported IS NOT NULL
