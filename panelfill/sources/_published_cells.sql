-- Current published text of every published cell, any year, with the base code.
SELECT doncode AS entity_id, CAST(kpi_year AS INTEGER) AS period,
       regexp_replace(kpi_code, '_IP$', '') AS indicator,
       max(CASE WHEN rn = 1 THEN value END) AS raw, max(fetched_at) AS last_landed
FROM (SELECT *, row_number() OVER (PARTITION BY doncode, kpi_year, kpi_code
                                   ORDER BY (value IS NULL), fetched_at DESC, row_id ASC) AS rn
      FROM kpi_values
      WHERE endpoint = 'KpiImputedValue' AND doncode IS NOT NULL AND kpi_code LIKE '%\_IP' ESCAPE '\') k
GROUP BY 1, 2, 3
