-- The winning override of each corrected cell, and for all others the landed rows that their method reads.
WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}, {{prepared}}, {{final}},
records AS (
  SELECT doncode AS entity_id, kpi_code AS indicator, CAST(kpi_year AS INTEGER) AS period, row_id, fetched_at, {{parse(value)}} AS number
  FROM kpi_values WHERE endpoint = 'KpiValue' AND value IS NOT NULL AND doncode IS NOT NULL AND kpi_year BETWEEN 2020 AND 2023
  QUALIFY row_number() OVER (PARTITION BY doncode, kpi_code, kpi_year ORDER BY fetched_at DESC, row_id) = 1
),
earlier AS (SELECT *, max(period) OVER (PARTITION BY entity_id, indicator) AS newest FROM records WHERE period < 2023 AND number IS NOT NULL)
SELECT f.entity_id, f.indicator, f.method, r.row_id AS record_id, r.period, r.fetched_at AS recorded_at, r.number AS value
FROM final f JOIN records r USING (entity_id, indicator) WHERE f.method = 'reported' AND r.period = 2023
UNION ALL
SELECT f.entity_id, f.indicator, f.method, r.row_id, r.period, r.fetched_at, r.number
FROM final f JOIN earlier r USING (entity_id, indicator) WHERE f.method = 'mean' OR (f.method = 'carry' AND r.period = r.newest)
UNION ALL
SELECT f.entity_id, f.indicator, f.method, o.override_id, o.year, o.entered_at, CAST(o.value AS DOUBLE)
FROM final f JOIN (SELECT * FROM manual_overrides WHERE year = 2023
                   QUALIFY row_number() OVER (PARTITION BY doncode, kpi_code ORDER BY entered_at DESC, override_id DESC) = 1) o
  ON o.doncode = f.entity_id AND o.kpi_code = f.indicator WHERE f.method = 'override'
