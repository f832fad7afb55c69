"""Survey conventions: indicator classes, flags, suffixes and default years."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Spec:
    """Everything the pipeline needs to know about one survey.

    The class lists and codebook notes below are the survey's own: they decide
    which indicators are filled and by which rule.
    """

    # Fixed indicator lists; a listed code takes this class whatever its note.
    governance: tuple[str, ...] = ("KPI_GB_Tot", "KPI_PeopleVol_Tot", "KPI_PStaff_Tot", "KPI_noLocalUnits")
    finance: tuple[str, ...] = ("KPI_IncomeLC_CHF", "KPI_expenditureLC_CHF")
    # Order of the reach columns; other codes follow by name.
    reach_first: tuple[str, ...] = (
        "KPI_ReachShelter_CPD", "KPI_ReachHealth_CPD", "KPI_ReachWater_CPD", "KPI_ReachFood_CPD", "KPI_ReachCash_CPD",
        "KPI_ReachDisaster_CPD", "KPI_ReachRecovery_CPD", "KPI_ReachMigrant_CPD", "KPI_ReachPsycho_CPD", "KPI_ReachInclusion_CPD",
        "KPI_ReachSchool_CPD", "KPI_ReachHeat_CPD", "KPI_ReachFlood_CPD", "KPI_ReachEpidemic_CPD", "KPI_ReachRestore_CPD")
    reach_extra: tuple[str, ...] = ("KPI_TrainFA_Tot", "KPI_DonBlood_Tot")
    # Codebook notes that select reach and metadata indicators (matched exactly).
    reach_note: str = "NS Reach - CPD"
    metadata_note: str = "Metadata"
    # Key fields listed under the metadata note that are not indicators.
    metadata_excluded: tuple[str, ...] = ("KPI_Year", "DON_Code", "KPI_Id")
    # Submission flags: the whole report, and its governance section.
    submitted_flag: str = "KPI_WasSubmitted"
    section_flag: str = "KPI_NSGS_WasSubmitted"
    # Metadata indicators listed first in the status matrix.
    priority: tuple[str, ...] = ("KPI_WasSubmitted", "validated")
    # Date indicators used for the submission timeline.
    submission_dates: tuple[str, ...] = ("KPI_FirstSubmitDate", "KPI_NSR_SubmitDate")
    # Endpoints of the landed value records and the suffix of published codes.
    reported_endpoint: str = "KpiValue"
    published_endpoint: str = "KpiImputedValue"
    published_suffix: str = "_IP"
    # Provenance labels of a published cell.
    reported_label: str = "NSI"
    imputed_label: str = "I"
    # Years a fill may look back over.
    lookback: int = 3
    # Reporting years held by the survey and the newest one.
    first_year: int = 2016
    last_year: int = 2023
    classes: tuple[str, ...] = field(default=("reach", "governance", "finance", "metadata"))

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def target(self) -> int:
        return self.last_year

    @property
    def imputable_classes(self) -> tuple[str, ...]:
        return ("reach", "governance", "finance")


DEFAULT_SPEC = Spec()
