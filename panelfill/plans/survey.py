"""One survey's landed tables and the derived tables every job shares.

Everything is lazy: properties return DataFrames, and only the small
indicator classification (a fixed catalog) is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelfill.operators import impute as imp
from panelfill.operators import panel as pnl
from panelfill.operators import prepare as prep
from panelfill.operators import reconcile as rec
from panelfill.operators import publish as pub
from panelfill.sources.codebook import IndicatorClasses, classify_indicators, indicator_classes
from panelfill.sources.observations import scan_numbers, scan_observations
from panelfill.sources.registry import scan_entities
from panelfill.sources.tables import LandedTables, landed_tables
from panelfill.spec import DEFAULT_SPEC, Spec


class Survey:
    """Derived tables of one survey, built on demand from its landed tables."""

    def __init__(self, spark: SparkSession, folder: str, spec: Spec = DEFAULT_SPEC,
                 tables: LandedTables | None = None):
        self.spark = spark
        self.spec = spec
        self.tables = tables or landed_tables(spark, folder)

    # -- catalog and registry ------------------------------------------------
    def classified(self) -> DataFrame:
        return classify_indicators(self.tables.codebook, self.spec)

    @cached_property
    def classes(self) -> IndicatorClasses:
        return indicator_classes(self.tables.codebook, self.spec)

    @property
    def entities(self) -> DataFrame:
        return scan_entities(self.tables.entity_pages)

    # -- observations and panel ----------------------------------------------
    def observations(self, indicators: Sequence[str] | None = None,
                     years: Sequence[int] | None = None) -> DataFrame:
        return scan_observations(self.tables.kpi_values, indicators,
                                 self.spec.years if years is None else years, self.spec.reported_endpoint)

    def numbers(self, indicators: Sequence[str], years: Sequence[int]) -> DataFrame:
        """The observations without their text; see ``scan_numbers``."""
        return scan_numbers(self.tables.kpi_values, [self.spec.reported_endpoint], indicators, years)

    def panel(self, years: Sequence[int] | None = None, indicators: Sequence[str] | None = None) -> DataFrame:
        years = self.spec.years if years is None else list(years)
        indicators = self.classes.loaded if indicators is None else list(indicators)
        return pnl.load_panel(self.entities, self.numbers(indicators, years), indicators, years)

    def panel_text(self, years: Sequence[int]) -> DataFrame:
        """The long panel with the current text (``raw``) instead of the parsed value."""
        indicators = self.classes.loaded
        return pnl.load_panel(self.entities, self.observations(indicators, years), indicators, years, column="raw")

    def published(self, periods: Sequence[int]) -> DataFrame:
        return pnl.load_published(self.entities, self.tables.kpi_values, self.classes.imputable, periods, self.spec)

    # -- imputation -----------------------------------------------------------
    def fill_inputs(self, targets: Sequence[int], forced: DataFrame | None = None) -> DataFrame:
        lo = min(targets) - self.spec.lookback
        years = list(range(lo, max(targets) + 1))
        codes = self.classes.imputable + [self.spec.submitted_flag, self.spec.section_flag]
        return imp.fill_inputs(self.entities, self.numbers(codes, years), self.classes, targets,
                               self.spec, forced)

    def target_inputs(self, target: int, forced: DataFrame | None = None) -> DataFrame:
        return self.fill_inputs([target], forced).drop("target")

    def imputed(self, target: int) -> DataFrame:
        return imp.impute_target_year(self.target_inputs(target))

    def prepared(self, target: int) -> DataFrame:
        return prep.prepare_target_year(self.imputed(target), target, self.spec)

    def final(self, target: int) -> DataFrame:
        return prep.apply_overrides(self.prepared(target), self.tables.manual_overrides, target,
                                    self.classes.imputable)

    def final_with_published(self, target: int, overrides: bool = True) -> DataFrame:
        """Final cells carrying the published ``current`` and ``previous`` values.

        Reported and published cells come from one scan and one aggregation
        of the landed values, and meet the fill inputs in the same grouping.
        """
        lo = target - self.spec.lookback
        years = list(range(lo, target + 1))
        codes = (self.classes.imputable + [self.spec.submitted_flag, self.spec.section_flag]
                 + [c + self.spec.published_suffix for c in self.classes.imputable])
        cells = scan_numbers(self.tables.kpi_values, [self.spec.reported_endpoint, self.spec.published_endpoint],
                             codes, years)
        inputs = imp.fill_inputs(self.entities, cells, self.classes, [target], self.spec,
                                 with_published=True).drop("target")
        imputed = imp.impute(inputs).select("entity_id", "indicator", "value", "method", "current", "previous")
        prepared = prep.prepare_target_year(imputed, target, self.spec, keep=("current", "previous"))
        if not overrides:
            return prepared
        return prep.apply_overrides(prepared, self.tables.manual_overrides, target, self.classes.imputable)

    def diff(self, target: int) -> DataFrame:
        """Final cells against the published ones: ``new, current, source, changed`` plus
        ``method`` and ``previous``."""
        return rec.diff_carried(self.final_with_published(target))

    def requests(self, target: int, user: str, changed_only: bool = True) -> DataFrame:
        return pub.publish_requests(self.diff(target), target, user, changed_only, self.spec)

    def flags_at(self, target: int) -> DataFrame:
        """``entity_id, submitted, gov_submitted`` at a year, for every reporting entity."""
        return imp.submission_flags(self.numbers([self.spec.submitted_flag, self.spec.section_flag], [target]), target, self.spec)
