WITH {{classes}}
SELECT c.class, CAST(count(x.indicator) AS BIGINT) AS n_indicators
FROM (VALUES ('reach'), ('governance'), ('finance'), ('metadata')) c(class)
LEFT JOIN classes x ON x.class = c.class
GROUP BY c.class
