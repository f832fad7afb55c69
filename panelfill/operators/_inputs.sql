-- Fill inputs for target year 2023: reported value, mean and latest value of 2020-2022, flags.
SELECT e.entity_id, i.indicator, i.class, h.reported, h.mean, h.carry, f.submitted, f.gov_submitted
FROM entities e
CROSS JOIN (SELECT indicator, class FROM classes WHERE class IN ('reach', 'governance', 'finance')) i
LEFT JOIN (SELECT entity_id, indicator,
                  max(CASE WHEN period = 2023 THEN value END) AS reported,
                  avg(CASE WHEN period BETWEEN 2020 AND 2022 THEN value END) AS mean,
                  arg_max(value, period) FILTER (WHERE period BETWEEN 2020 AND 2022 AND value IS NOT NULL) AS carry
           FROM obs GROUP BY 1, 2) h ON h.entity_id = e.entity_id AND h.indicator = i.indicator
LEFT JOIN (SELECT entity_id,
                  max(CASE WHEN indicator = 'KPI_WasSubmitted'
                           THEN CASE WHEN value = 1 THEN 1 WHEN value = 0 THEN 0 END END) AS submitted,
                  max(CASE WHEN indicator = 'KPI_NSGS_WasSubmitted'
                           THEN CASE WHEN value = 1 THEN 1 WHEN value = 0 THEN 0 END END) AS gov_submitted
           FROM obs WHERE period = 2023 GROUP BY 1) f ON f.entity_id = e.entity_id
