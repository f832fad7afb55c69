WITH {{cells}}, {{obs}},
fl AS (SELECT doncode AS entity_id, CAST(kpi_year AS INTEGER) AS period, kpi_code AS indicator,
              min(fetched_at) FILTER (WHERE value IS NOT NULL) AS first_landed
       FROM kpi_values
       WHERE endpoint = 'KpiValue' AND doncode IS NOT NULL
         AND kpi_year IN (2016, 2017, 2018, 2019, 2020, 2021, 2022, 2023)
       GROUP BY 1, 2, 3)
SELECT o.entity_id, o.period, o.indicator, fl.first_landed, o.value, o.n_rows
FROM obs o JOIN fl USING (entity_id, period, indicator)
WHERE fl.first_landed > make_timestamp(o.period + 2, 1, 1, 0, 0, 0)
