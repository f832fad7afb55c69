WITH {{entities}}, {{classes}},
w AS (SELECT doncode, kpi_code, year, override_id, entered_at, value FROM (
        SELECT *, row_number() OVER (PARTITION BY doncode, kpi_code, year ORDER BY entered_at DESC, override_id DESC) rn
        FROM manual_overrides
        WHERE kpi_code IN (SELECT indicator FROM classes WHERE class IN ('reach', 'governance', 'finance'))
          AND doncode IN (SELECT entity_id FROM entities)) x WHERE rn = 1),
c AS (SELECT k.doncode, k.kpi_code, w.year, arg_max(k.value, (k.fetched_at, -k.row_id)) AS raw,
             arg_max(k.value, (k.fetched_at, -k.row_id)) FILTER (WHERE k.fetched_at <= w.entered_at) AS known, max(k.fetched_at) AS landed_at
      FROM w JOIN kpi_values k ON k.doncode = w.doncode AND k.kpi_code = w.kpi_code AND k.kpi_year = w.year
      WHERE k.endpoint = 'KpiValue' AND k.value IS NOT NULL GROUP BY 1, 2, 3)
SELECT w.doncode AS entity_id, w.kpi_code AS indicator, w.year AS period, w.override_id, w.entered_at,
       w.value AS override_value, {{parse(c.raw)}} AS reported, c.landed_at
FROM w JOIN c ON c.doncode = w.doncode AND c.kpi_code = w.kpi_code AND c.year = w.year
WHERE c.landed_at > w.entered_at AND c.raw IS DISTINCT FROM c.known
