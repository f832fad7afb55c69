WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}},
r AS (SELECT *, reported IS NULL AND coalesce(submitted, -1) <> 1 AND carry IS NOT NULL AS filled
      FROM inputs WHERE class IN ('governance', 'finance'))
SELECT entity_id, indicator, reported, CASE WHEN filled THEN carry ELSE reported END AS value, filled FROM r
