WITH {{entities}}, {{cells}}, {{obs}}, {{classes}}, {{inputs}},
forced AS (SELECT DISTINCT doncode AS entity_id FROM manual_overrides WHERE year = 2023),
m AS (SELECT g.*, g.entity_id IN (SELECT entity_id FROM forced) AS f FROM inputs g),
r AS (SELECT *, CASE WHEN reported IS NOT NULL THEN 'reported'
                     WHEN class = 'reach' AND (f OR coalesce(submitted, -1) <> 1) AND mean IS NOT NULL THEN 'mean'
                     WHEN class = 'finance' AND (f OR coalesce(submitted, -1) <> 1) AND carry IS NOT NULL THEN 'carry'
                     WHEN class = 'governance'
                          AND (f OR NOT (coalesce(submitted, -1) = 1 AND coalesce(gov_submitted, -1) = 1))
                          AND carry IS NOT NULL THEN 'carry'
                     ELSE 'missing' END AS method FROM m)
SELECT entity_id, indicator, class, reported,
       CASE method WHEN 'reported' THEN reported WHEN 'mean' THEN mean WHEN 'carry' THEN carry END AS value, method
FROM r
