WITH per AS (SELECT endpoint, kpi_code, doncode, count(*) AS n FROM kpi_values GROUP BY 1, 2, 3),
top AS (SELECT endpoint, kpi_code, doncode AS top_entity, n AS top_rows FROM (
          SELECT *, row_number() OVER (PARTITION BY endpoint, kpi_code ORDER BY n DESC, doncode ASC NULLS FIRST) rn
          FROM per) x WHERE rn = 1),
agg AS (SELECT endpoint, kpi_code, count(*) AS n_rows,
               count(DISTINCT (coalesce(doncode, chr(0)), doncode IS NULL, kpi_year, coalesce(value, chr(0)), value IS NULL))
                 AS n_records,
               count(DISTINCT (coalesce(doncode, chr(0)), doncode IS NULL, kpi_year)) AS n_cells
        FROM kpi_values GROUP BY 1, 2)
SELECT a.endpoint, a.kpi_code, a.n_rows, a.n_records, a.n_rows - a.n_records AS n_repeats, a.n_cells,
       t.top_entity, t.top_rows
FROM agg a JOIN top t USING (endpoint, kpi_code)
