WITH {{cells}}, {{obs}}
SELECT indicator, count(raw) AS n_cells, count(raw) FILTER (WHERE value IS NULL) AS n_bad,
       count(raw) FILTER (WHERE value IS NULL) = 0 AS numeric
FROM obs GROUP BY indicator
