WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}},
r AS (SELECT *, reported IS NULL AND coalesce(submitted, -1) <> 1 AND mean IS NOT NULL AS filled
      FROM inputs WHERE class = 'reach')
SELECT entity_id, indicator, reported, CASE WHEN filled THEN mean ELSE reported END AS value, filled FROM r
