-- Fill inputs for every year of the CTE "targets" (column target), lookback 3.
SELECT e.entity_id, i.indicator, i.class, t.target, h.reported, h.mean, h.carry, h.carry_period, f.submitted,
       f.gov_submitted
FROM entities e
CROSS JOIN (SELECT indicator, class FROM classes WHERE class IN ('reach', 'governance', 'finance')) i
CROSS JOIN targets t
LEFT JOIN (SELECT o.entity_id, o.indicator, t.target,
                  max(CASE WHEN o.period = t.target THEN o.value END) AS reported,
                  avg(CASE WHEN o.period < t.target THEN o.value END) AS mean,
                  arg_max(o.value, o.period) FILTER (WHERE o.period < t.target AND o.value IS NOT NULL) AS carry,
                  max(o.period) FILTER (WHERE o.period < t.target AND o.value IS NOT NULL) AS carry_period
           FROM obs o JOIN targets t ON o.period BETWEEN t.target - 3 AND t.target
           GROUP BY 1, 2, 3) h ON h.entity_id = e.entity_id AND h.indicator = i.indicator AND h.target = t.target
LEFT JOIN (SELECT entity_id, period AS target,
                  max(CASE WHEN indicator = 'KPI_WasSubmitted'
                           THEN CASE WHEN value = 1 THEN 1 WHEN value = 0 THEN 0 END END) AS submitted,
                  max(CASE WHEN indicator = 'KPI_NSGS_WasSubmitted'
                           THEN CASE WHEN value = 1 THEN 1 WHEN value = 0 THEN 0 END END) AS gov_submitted
           FROM obs GROUP BY 1, 2) f ON f.entity_id = e.entity_id AND f.target = t.target
