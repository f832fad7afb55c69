-- Imputes 2023 anew for every fetch date, from the rows fetched up to that date.
WITH {{entities}}, {{classes}},
landed AS (
  SELECT *, CAST(fetched_at AS DATE) AS landed_on FROM kpi_values WHERE endpoint = 'KpiValue'
),
dates AS (
  SELECT DISTINCT landed_on AS run_date FROM landed
  WHERE landed_on >= (SELECT min(landed_on) FROM landed WHERE kpi_year = 2023)
),
texts AS (
  SELECT d.run_date, l.doncode AS entity_id, l.kpi_year AS period, l.kpi_code AS indicator, l.value AS raw
  FROM dates d JOIN landed l ON l.landed_on <= d.run_date
  WHERE l.doncode IS NOT NULL AND l.value IS NOT NULL AND l.kpi_year BETWEEN 2020 AND 2023
    AND (l.kpi_code IN ('KPI_WasSubmitted', 'KPI_NSGS_WasSubmitted')
         OR l.kpi_code IN (SELECT indicator FROM classes WHERE class <> 'metadata'))
  QUALIFY row_number() OVER (PARTITION BY d.run_date, l.doncode, l.kpi_year, l.kpi_code
                             ORDER BY l.fetched_at DESC, l.row_id) = 1
),
obs AS (SELECT *, {{parse(raw)}} AS value FROM texts),
inputs AS (
  SELECT d.run_date, e.entity_id, i.indicator, i.class, h.reported, h.mean, h.carry, f.submitted, f.gov_submitted
  FROM dates d CROSS JOIN entities e CROSS JOIN (SELECT indicator, class FROM classes WHERE class <> 'metadata') i
  LEFT JOIN (SELECT run_date, entity_id, indicator, max(CASE WHEN period = 2023 THEN value END) AS reported,
                    avg(CASE WHEN period < 2023 THEN value END) AS mean,
                    arg_max(value, period) FILTER (WHERE period < 2023 AND value IS NOT NULL) AS carry
             FROM obs GROUP BY 1, 2, 3) h USING (run_date, entity_id, indicator)
  LEFT JOIN (SELECT run_date, entity_id, max(CASE WHEN indicator = 'KPI_WasSubmitted' THEN value END) AS submitted,
                    max(CASE WHEN indicator = 'KPI_NSGS_WasSubmitted' THEN value END) AS gov_submitted
             FROM obs WHERE period = 2023 GROUP BY 1, 2) f USING (run_date, entity_id)
),
cells AS (
  SELECT run_date, entity_id, indicator,
         CASE WHEN reported IS NOT NULL THEN 'reported'
              WHEN class = 'reach' AND submitted IS DISTINCT FROM 1 AND mean IS NOT NULL THEN 'mean'
              WHEN carry IS NULL OR class = 'reach' THEN 'missing'
              WHEN submitted IS DISTINCT FROM 1 OR (class = 'governance' AND gov_submitted IS DISTINCT FROM 1) THEN 'carry'
              ELSE 'missing' END AS method,
         CAST(trunc(CASE method WHEN 'reported' THEN reported WHEN 'mean' THEN mean WHEN 'carry' THEN carry END) AS BIGINT) AS value
  FROM inputs
),
steps AS (SELECT *, lag(value) OVER (PARTITION BY entity_id, indicator ORDER BY run_date) AS old FROM cells)
SELECT run_date, indicator, count(*) FILTER (WHERE method = 'reported') AS n_reported,
       count(*) FILTER (WHERE method IN ('mean', 'carry')) AS n_imputed,
       count(*) FILTER (WHERE method = 'missing') AS n_missing, CAST(coalesce(sum(value), 0) AS DOUBLE) AS total,
       count(*) FILTER (WHERE value IS DISTINCT FROM old) AS n_changed
FROM steps GROUP BY 1, 2
