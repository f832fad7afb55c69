-- Indicator classes: fixed lists first, then the codebook note.
SELECT indicator, class, note, in_codebook FROM (
  SELECT coalesce(c.kpi_code, l.indicator) AS indicator,
         coalesce(l.cls, CASE WHEN c.kpi_note = 'NS Reach - CPD' THEN 'reach'
                              WHEN c.kpi_note = 'Metadata' AND c.kpi_code NOT IN ('KPI_Year', 'DON_Code', 'KPI_Id')
                              THEN 'metadata' END) AS class,
         c.kpi_note AS note, c.kpi_code IS NOT NULL AS in_codebook
  FROM indicator_codebook c
  FULL OUTER JOIN (VALUES ('KPI_GB_Tot', 'governance'), ('KPI_PeopleVol_Tot', 'governance'),
                          ('KPI_PStaff_Tot', 'governance'), ('KPI_noLocalUnits', 'governance'),
                          ('KPI_IncomeLC_CHF', 'finance'), ('KPI_expenditureLC_CHF', 'finance'),
                          ('KPI_TrainFA_Tot', 'reach'), ('KPI_DonBlood_Tot', 'reach')) l(indicator, cls)
    ON c.kpi_code = l.indicator) x
WHERE class IS NOT NULL
