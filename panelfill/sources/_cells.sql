-- Current text and row count of every reported cell, years 2016-2023.
SELECT doncode AS entity_id, CAST(kpi_year AS INTEGER) AS period, kpi_code AS indicator,
       max(CASE WHEN rn = 1 THEN value END) AS raw, count(*) AS n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY doncode, kpi_year, kpi_code
                                   ORDER BY (value IS NULL), fetched_at DESC, row_id ASC) AS rn
      FROM kpi_values
      WHERE endpoint = 'KpiValue' AND doncode IS NOT NULL
        AND kpi_year IN (2016, 2017, 2018, 2019, 2020, 2021, 2022, 2023)) k
GROUP BY 1, 2, 3
