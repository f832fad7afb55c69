WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{panel_2019_2023}},
w AS (SELECT entity_id, period, indicator, value,
             avg(value) OVER (PARTITION BY entity_id, indicator) AS mean,
             sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END)
               OVER (PARTITION BY entity_id, indicator ORDER BY period
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gaps
      FROM panel_2019_2023 WHERE indicator IN (SELECT indicator FROM classes WHERE class = 'reach'))
SELECT entity_id, period, indicator,
       CASE WHEN value IS NULL AND gaps <= 3 AND mean IS NOT NULL THEN mean ELSE value END AS value,
       value IS NULL AND gaps <= 3 AND mean IS NOT NULL AS filled
FROM w
