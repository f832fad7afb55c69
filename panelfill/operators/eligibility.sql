WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}}
SELECT entity_id, indicator, class, submitted, gov_submitted, reported IS NULL AS missing,
       reported IS NULL AND CASE WHEN class IN ('reach', 'finance') THEN coalesce(submitted, -1) <> 1
                                 ELSE NOT (coalesce(submitted, -1) = 1 AND coalesce(gov_submitted, -1) = 1) END
         AS eligible
FROM inputs
