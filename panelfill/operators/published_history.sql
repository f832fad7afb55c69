WITH l AS (SELECT doncode, kpi_year, kpi_code, fetched_at, CAST(trunc({{parse(arg_min(value, row_id))}}) AS BIGINT) AS value
     FROM kpi_values WHERE endpoint = 'KpiImputedValue' AND doncode IS NOT NULL AND value IS NOT NULL AND kpi_code LIKE '%\_IP' ESCAPE '\'
     GROUP BY 1, 2, 3, 4),
n AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND value IS NOT DISTINCT FROM lag(value) OVER w THEN 0 ELSE 1 END AS new
      FROM l WINDOW w AS (PARTITION BY doncode, kpi_year, kpi_code ORDER BY fetched_at)),
v AS (SELECT *, sum(new) OVER (PARTITION BY doncode, kpi_year, kpi_code ORDER BY fetched_at) AS version FROM n),
g AS (SELECT doncode, kpi_year, kpi_code, version, min(fetched_at) AS valid_from, any_value(value) AS value, count(*) AS n_landings
      FROM v GROUP BY 1, 2, 3, 4)
SELECT doncode AS entity_id, CAST(kpi_year AS INTEGER) AS period, kpi_code[:-4] AS indicator, valid_from,
       lead(valid_from) OVER (PARTITION BY doncode, kpi_year, kpi_code ORDER BY version) AS valid_to, value, n_landings
FROM g
