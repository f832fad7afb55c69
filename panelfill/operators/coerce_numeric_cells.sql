SELECT row_id, doncode, kpi_code, kpi_year, value, fetched_at
FROM kpi_values
WHERE endpoint = 'KpiValue' AND value IS NOT NULL
  AND kpi_code IN (SELECT kpi_code FROM indicator_codebook WHERE kpi_type IN ('number', 'flag'))
  AND {{parse(value)}} IS NULL
