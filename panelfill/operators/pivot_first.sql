WITH {{cells}}, {{obs}},
f AS (SELECT *, CASE WHEN value = 1 THEN 1 WHEN value = 0 THEN 0 END AS flag FROM obs)
SELECT entity_id, period,
  max(CASE WHEN indicator = 'KPI_ReachShelter_CPD' THEN value END) AS KPI_ReachShelter_CPD,
  max(CASE WHEN indicator = 'KPI_ReachHealth_CPD' THEN value END) AS KPI_ReachHealth_CPD,
  max(CASE WHEN indicator = 'KPI_ReachWater_CPD' THEN value END) AS KPI_ReachWater_CPD,
  max(CASE WHEN indicator = 'KPI_ReachFood_CPD' THEN value END) AS KPI_ReachFood_CPD,
  max(CASE WHEN indicator = 'KPI_ReachCash_CPD' THEN value END) AS KPI_ReachCash_CPD,
  max(CASE WHEN indicator = 'KPI_ReachDisaster_CPD' THEN value END) AS KPI_ReachDisaster_CPD,
  max(CASE WHEN indicator = 'KPI_ReachRecovery_CPD' THEN value END) AS KPI_ReachRecovery_CPD,
  max(CASE WHEN indicator = 'KPI_ReachMigrant_CPD' THEN value END) AS KPI_ReachMigrant_CPD,
  max(CASE WHEN indicator = 'KPI_ReachPsycho_CPD' THEN value END) AS KPI_ReachPsycho_CPD,
  max(CASE WHEN indicator = 'KPI_ReachInclusion_CPD' THEN value END) AS KPI_ReachInclusion_CPD,
  max(CASE WHEN indicator = 'KPI_ReachSchool_CPD' THEN value END) AS KPI_ReachSchool_CPD,
  max(CASE WHEN indicator = 'KPI_ReachHeat_CPD' THEN value END) AS KPI_ReachHeat_CPD,
  max(CASE WHEN indicator = 'KPI_ReachFlood_CPD' THEN value END) AS KPI_ReachFlood_CPD,
  max(CASE WHEN indicator = 'KPI_ReachEpidemic_CPD' THEN value END) AS KPI_ReachEpidemic_CPD,
  max(CASE WHEN indicator = 'KPI_ReachRestore_CPD' THEN value END) AS KPI_ReachRestore_CPD,
  max(CASE WHEN indicator = 'KPI_TrainFA_Tot' THEN value END) AS KPI_TrainFA_Tot,
  max(CASE WHEN indicator = 'KPI_DonBlood_Tot' THEN value END) AS KPI_DonBlood_Tot,
  max(CASE WHEN indicator = 'KPI_GB_Tot' THEN value END) AS KPI_GB_Tot,
  max(CASE WHEN indicator = 'KPI_PeopleVol_Tot' THEN value END) AS KPI_PeopleVol_Tot,
  max(CASE WHEN indicator = 'KPI_PStaff_Tot' THEN value END) AS KPI_PStaff_Tot,
  max(CASE WHEN indicator = 'KPI_noLocalUnits' THEN value END) AS KPI_noLocalUnits,
  max(CASE WHEN indicator = 'KPI_IncomeLC_CHF' THEN value END) AS KPI_IncomeLC_CHF,
  max(CASE WHEN indicator = 'KPI_expenditureLC_CHF' THEN value END) AS KPI_expenditureLC_CHF,
  CAST(max(CASE WHEN indicator = 'KPI_WasSubmitted' THEN flag END) AS INTEGER) AS KPI_WasSubmitted,
  CAST(max(CASE WHEN indicator = 'KPI_NSGS_WasSubmitted' THEN flag END) AS INTEGER) AS KPI_NSGS_WasSubmitted,
  CAST(max(CASE WHEN indicator = 'validated' THEN flag END) AS INTEGER) AS validated,
  max(CASE WHEN indicator = 'KPI_FirstSubmitDate' THEN raw END) AS KPI_FirstSubmitDate,
  max(CASE WHEN indicator = 'KPI_NSR_SubmitDate' THEN raw END) AS KPI_NSR_SubmitDate
FROM f
WHERE indicator IN ('KPI_ReachShelter_CPD', 'KPI_ReachHealth_CPD', 'KPI_ReachWater_CPD', 'KPI_ReachFood_CPD',
                    'KPI_ReachCash_CPD', 'KPI_ReachDisaster_CPD', 'KPI_ReachRecovery_CPD', 'KPI_ReachMigrant_CPD',
                    'KPI_ReachPsycho_CPD', 'KPI_ReachInclusion_CPD', 'KPI_ReachSchool_CPD', 'KPI_ReachHeat_CPD',
                    'KPI_ReachFlood_CPD', 'KPI_ReachEpidemic_CPD', 'KPI_ReachRestore_CPD', 'KPI_TrainFA_Tot',
                    'KPI_DonBlood_Tot', 'KPI_GB_Tot', 'KPI_PeopleVol_Tot', 'KPI_PStaff_Tot', 'KPI_noLocalUnits',
                    'KPI_IncomeLC_CHF', 'KPI_expenditureLC_CHF', 'KPI_WasSubmitted', 'KPI_NSGS_WasSubmitted',
                    'validated', 'KPI_FirstSubmitDate', 'KPI_NSR_SubmitDate')
GROUP BY entity_id, period
