-- Class rules applied to the fill inputs.
SELECT entity_id, indicator, class, reported,
       CASE method WHEN 'reported' THEN reported WHEN 'mean' THEN mean WHEN 'carry' THEN carry END AS value,
       method
FROM (
  SELECT g.*,
         CASE WHEN reported IS NOT NULL THEN 'reported'
              WHEN class = 'reach' AND coalesce(submitted, -1) <> 1 AND mean IS NOT NULL THEN 'mean'
              WHEN class = 'finance' AND coalesce(submitted, -1) <> 1 AND carry IS NOT NULL THEN 'carry'
              WHEN class = 'governance' AND NOT (coalesce(submitted, -1) = 1 AND coalesce(gov_submitted, -1) = 1)
                   AND carry IS NOT NULL THEN 'carry'
              ELSE 'missing' END AS method
  FROM inputs g) m
