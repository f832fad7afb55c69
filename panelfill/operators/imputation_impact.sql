WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
targets AS (SELECT * FROM (VALUES (2022), (2023)) v(target)),
{{inputs_multi}}, {{imputed_multi}},
s AS (SELECT indicator, target AS period, coalesce(sum(CAST(reported AS DECIMAL(38, 6))), 0) AS before,
             CAST(coalesce(sum(CAST(trunc(value) AS BIGINT)), 0) AS BIGINT) AS after,
             count(*) FILTER (WHERE method IN ('mean', 'carry')) AS n_imputed
      FROM imputed_multi GROUP BY 1, 2)
SELECT indicator, period, CAST(before AS DOUBLE) AS before, after, CAST(after - before AS DOUBLE) AS added, n_imputed FROM s
