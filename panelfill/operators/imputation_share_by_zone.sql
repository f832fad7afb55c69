WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}, {{imputed}}
SELECT e.zone, i.indicator, count(*) FILTER (WHERE method = 'reported') AS n_reported,
       count(*) FILTER (WHERE method IN ('mean', 'carry')) AS n_imputed,
       count(*) FILTER (WHERE method = 'missing') AS n_missing,
       CAST(coalesce(sum(CAST(trunc(value) AS BIGINT)) FILTER (WHERE method IN ('mean', 'carry')), 0) AS BIGINT)
         AS imputed_value,
       CASE WHEN count(*) FILTER (WHERE method IN ('reported', 'mean', 'carry')) > 0
            THEN CAST(count(*) FILTER (WHERE method IN ('mean', 'carry')) AS DOUBLE)
                 / count(*) FILTER (WHERE method IN ('reported', 'mean', 'carry')) END AS imputed_share
FROM imputed i JOIN entities e USING (entity_id)
GROUP BY 1, 2
