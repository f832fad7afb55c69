WITH {{entities}}, {{cells}}, {{obs}}, {{classes}},
targets AS (SELECT CAST(range AS INTEGER) AS target FROM range(2019, 2024)),
{{inputs_multi}}, {{imputed_multi}},
c AS (SELECT target AS period, indicator, count(*) FILTER (WHERE method = 'reported') AS n_reported,
             count(*) FILTER (WHERE method = 'mean') AS n_mean, count(*) FILTER (WHERE method = 'carry') AS n_carry,
             count(*) FILTER (WHERE method = 'missing') AS n_missing
      FROM imputed_multi GROUP BY 1, 2)
SELECT period, indicator, n_reported, n_mean, n_carry, n_missing,
       CASE WHEN n_mean + n_carry + n_reported > 0
            THEN CAST(n_mean + n_carry AS DOUBLE) / (n_mean + n_carry + n_reported) END AS imputed_share
FROM c
