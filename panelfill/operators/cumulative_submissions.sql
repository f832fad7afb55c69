WITH {{cells}},
d AS (SELECT indicator AS date_indicator, period, trim(raw) AS t FROM cells
      WHERE indicator IN ('KPI_FirstSubmitDate', 'KPI_NSR_SubmitDate') AND period BETWEEN 2020 AND 2023),
p AS (SELECT date_indicator, period,
             CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')
                  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
                  WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(t, '%d/%m/%Y') END AS d
      FROM d),
m AS (SELECT date_indicator, period, CAST(month(d) AS INTEGER) AS month, count(*) AS n
      FROM p WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT date_indicator, period, month, n,
       CAST(sum(n) OVER (PARTITION BY date_indicator, period ORDER BY month) AS BIGINT) AS cumulative
FROM m
