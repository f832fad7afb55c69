"""Jobs over a folder of landed survey tables: ``job(spark, folder, **params)``.

Each returns a DataFrame over the whole landed tables (nothing sampled or
capped).  Defaults follow the survey: target year 2023, reporting years
2016-2023, a lookback of three years.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.operators import history as hist
from panelfill.operators import impute as imp
from panelfill.operators import panel as pnl
from panelfill.operators import prepare as prep
from panelfill.operators import publish as pub
from panelfill.operators import reconcile as rec
from panelfill.operators import replay
from panelfill.operators import reports as rep
from panelfill.operators import tracing
from panelfill.operators.backtest import imputation_backtest as _imputation_backtest
from panelfill.sources.audit_logs import read_audit_files, read_audit_logs as _read_audit_logs
from panelfill.sources.codebook import indicator_counts as _indicator_counts
from panelfill.sources.failures import scan_failures as _scan_failures
from panelfill.plans.survey import Survey
from panelfill.session import new_run_folder, save_table
from panelfill.spec import DEFAULT_SPEC

T = DEFAULT_SPEC.target
USER = "imputation"


def _written(df: DataFrame, job: str, out: str | None, partition_by: str | None = None) -> DataFrame:
    """Write a job's table into ``out`` (default: a new run folder) and return it read back."""
    return save_table(df, out or new_run_folder(df.sparkSession, job), partition_by)


# -- sources ------------------------------------------------------------------
def scan_entities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The registry: one current row per entity code, written as the entity table."""
    return _written(Survey(spark, folder).entities, "entities", out)


def scan_observations(spark: SparkSession, folder: str, indicators: Sequence[str] | None = None,
                      years: Sequence[int] | None = None, out: str | None = None) -> DataFrame:
    """Current reported text, parsed value and row count of every landed cell, written as the observation table."""
    return _written(Survey(spark, folder).observations(indicators, years), "observations", out)


def scan_failures(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Failed value requests and broken registry pages, written as the failure table."""
    s = Survey(spark, folder)
    return _written(_scan_failures(s.tables.kpi_requests, s.tables.entity_pages), "failures", out)


def classify_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Imputation class of each indicator."""
    return Survey(spark, folder).classified()


def indicator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of indicators per class."""
    return _indicator_counts(Survey(spark, folder).classified())


# -- panel --------------------------------------------------------------------
def load_panel(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Reported panel, long: every registered and reporting entity, year and indicator."""
    return Survey(spark, folder).panel(years)


def pivot_first(spark: SparkSession, folder: str) -> DataFrame:
    """Wide reported panel: one row per entity and year, one column per indicator."""
    s = Survey(spark, folder)
    return pnl.pivot_first(s.observations(s.classes.loaded), s.classes)


def load_published(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Published values of every registered entity for the target year and the one before."""
    return Survey(spark, folder).published([target - 1, target])


def entity_period_grid(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Every registered entity in every year, with its row key."""
    return pnl.entity_period_grid(Survey(spark, folder).entities, years or DEFAULT_SPEC.years)


def history_window(spark: SparkSession, folder: str, target: int = T,
                   lookback: int = DEFAULT_SPEC.lookback) -> DataFrame:
    """The reported panel over the target year and its lookback years."""
    return Survey(spark, folder).panel(list(range(target - lookback, target + 1)))


def coerce_numeric_cells(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine: landed number and flag values whose text does not parse, written as a table."""
    s = Survey(spark, folder)
    codes = (s.tables.codebook.where(F.col("kpi_type").isin("number", "flag"))
             .select("kpi_code").collect())
    return _written(pnl.coerce_numeric_cells(s.tables.kpi_values, [r[0] for r in codes]), "quarantine", out)


def coerce_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator: whether every current value converts to a number."""
    return pnl.coerce_numeric_columns(Survey(spark, folder).observations())


def unregistered_reporters(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that report values but are not registered."""
    s = Survey(spark, folder)
    return pnl.unregistered_reporters(s.tables.kpi_values, s.entities)


def namesake_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Names shared by several registered entities."""
    return pnl.namesake_entities(Survey(spark, folder).entities)


# -- imputation ---------------------------------------------------------------
def eligibility(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Which target-year cells may be filled, and the flags that decide it."""
    return imp.eligibility(Survey(spark, folder).target_inputs(target))


def fill_trailing_mean(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Reach gaps filled with the mean of the three prior years."""
    return imp.fill_trailing_mean(Survey(spark, folder).target_inputs(target))


def fill_forward(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Governance and finance gaps carried from the latest of the three prior years."""
    return imp.fill_forward(Survey(spark, folder).target_inputs(target))


def fill_section_gap(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Governance gaps of submitted reports whose section was not submitted."""
    return imp.fill_section_gap(Survey(spark, folder).target_inputs(target))


def impute_target_year(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Every registered entity's target-year value per imputable indicator, with the method."""
    return Survey(spark, folder).imputed(target)


def fill_group_mean(spark: SparkSession, folder: str, years: Sequence[int] = tuple(range(2019, 2024))) -> DataFrame:
    """Loader behaviour for reach: first three gaps of each series get its mean over all years."""
    s = Survey(spark, folder)
    panel = s.panel(list(years)).where(F.col("indicator").isin(list(s.classes.reach)))
    return imp.fill_group_mean(panel)


def impute_whole_column(spark: SparkSession, folder: str, target: int = T, out: str | None = None) -> DataFrame:
    """Script rule: an eligible target cell opens its indicator's whole column."""
    s = Survey(spark, folder)
    years = list(range(target - 4, target + 1))
    panel = s.panel(years).where(F.col("indicator").isin(s.classes.imputable))
    return imp.impute_whole_column(panel, s.flags_at(target), s.classes, target, out or new_run_folder(spark, "impute_whole_column"), s.spec)


def override_entities(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Entities analysts corrected for the year: the default set to force-fill."""
    mo = Survey(spark, folder).tables.manual_overrides
    return mo.where(F.col("year") == target).select(F.col("doncode").alias("entity_id")).distinct()


def force_impute(spark: SparkSession, folder: str, target: int = T,
                 entities: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Fill chosen entities' gaps whatever their flags; default: entities with overrides."""
    s = Survey(spark, folder)
    if entities is None:
        chosen = override_entities(spark, folder, target)
    elif isinstance(entities, DataFrame):
        chosen = entities.select("entity_id")
    else:
        chosen = spark.createDataFrame([(e,) for e in entities], "entity_id string")
    return imp.impute_target_year(s.target_inputs(target, forced=chosen))


def prepare_target_year(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Target-year cells as publishable integers tagged NSI (reported) or I (imputed)."""
    return Survey(spark, folder).prepared(target)


def impute_all_years(spark: SparkSession, folder: str, years: Sequence[int] = tuple(range(2019, 2024)),
                     out: str | None = None) -> DataFrame:
    """Prepared cells of every year, each imputed as its own target, in one pass; written by year."""
    return _written(backfill(spark, folder, years), "impute_all_years", out, "period")


def backfill(spark: SparkSession, folder: str, years: Sequence[int] = tuple(range(2019, 2024))) -> DataFrame:
    """The back-fill of ``impute_all_years`` as a lazy DataFrame."""
    s = Survey(spark, folder)
    filled = imp.impute(s.fill_inputs(list(years)))
    return filled.select("entity_id", F.col("target").alias("period"), "indicator",
                         F.col("value").try_cast("bigint").alias("value"),
                         F.when(F.col("method") == "reported", F.lit(s.spec.reported_label))
                         .otherwise(F.lit(s.spec.imputed_label)).alias("source"), "method")


def imputation_backtest(spark: SparkSession, folder: str, years: Sequence[int] = tuple(range(2019, 2024)),
                        out: str | None = None) -> DataFrame:
    """What imputation would have filled in for every reported cell, and how far off it is, per year and indicator."""
    s = Survey(spark, folder)
    return _imputation_backtest(s.fill_inputs(list(years)), list(years), s.classes.imputable,
                                out or new_run_folder(spark, "imputation_backtest"))


def weekly_recalculation(spark: SparkSession, folder: str, target: int = T, out: str | None = None) -> DataFrame:
    """What imputation gave after every fetch, and how many cells each fetch changed."""
    s = Survey(spark, folder)
    daily = replay.daily_values(s.tables.kpi_values, s.classes.imputable, target, s.spec)
    return replay.weekly_recalculation(_written(daily, "weekly_recalculation", out), s.entities, s.classes, target, s.spec)


def replay_past_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each value that earlier runs sent against what the rules give from the data of that time."""
    s = Survey(spark, folder)
    return replay.replay_past_runs(s.tables.post_results, s.tables.kpi_values, s.tables.manual_overrides, s.entities, s.classes, s.spec)


def trend_breakdown(spark: SparkSession, folder: str, years: Sequence[int] = tuple(range(2020, 2024))) -> DataFrame:
    """Yearly changes of each total, split into real change and change from gaps and fills."""
    targets = sorted({y - k for y in years for k in (0, 1)})
    return tracing.trend_breakdown(backfill(spark, folder, targets), years)


def value_lineage(spark: SparkSession, folder: str, target: int = T, out: str | None = None) -> DataFrame:
    """The landed records and overrides that each target-year value rests on."""
    s = Survey(spark, folder)
    codes = s.classes.imputable + [s.spec.submitted_flag, s.spec.section_flag]
    records = _written(tracing.current_records(s.tables.kpi_values, codes, range(target - s.spec.lookback, target + 1), s.spec), "value_lineage", out)
    imputed = imp.impute(imp.fill_inputs(s.entities, records, s.classes, [target], s.spec))
    return tracing.value_lineage(imputed, records, s.tables.manual_overrides, target, s.classes.imputable)


# -- overrides and review -----------------------------------------------------
def apply_overrides(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Prepared cells after analysts' corrections."""
    return Survey(spark, folder).final(target)


def override_report(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Old value, new value and difference of each applied override."""
    s = Survey(spark, folder)
    return prep.override_report(s.prepared(target), s.tables.manual_overrides, target, s.classes.imputable)


def diff_published(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Each final cell marked changed or unchanged against the published value."""
    return Survey(spark, folder).diff(target).select("entity_id", "indicator", "new", "current", "source", "changed")


def legacy_diff_published(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Older diff: skips indicators never published for the year; clears always count."""
    return rec.legacy_diff_carried(Survey(spark, folder).final_with_published(target))


def change_preview(spark: SparkSession, folder: str, target: int = T, changed_only: bool = True) -> DataFrame:
    """Dry-run listing of changed cells with delta and last year's published value."""
    return rec.change_preview(Survey(spark, folder).diff(target), None, target, changed_only)


def value_jumps(spark: SparkSession, folder: str, target: int = T, factor: float = 10.0) -> DataFrame:
    """Target-year cells more than ``factor`` times above or below last year's published value."""
    return rec.value_jumps(Survey(spark, folder).diff(target), factor)


def material_changes(spark: SparkSession, folder: str, target: int = T, indicator: str | None = None) -> DataFrame:
    """Changes that matter for review: not both blank-or-zero."""
    return rec.material_changes(change_preview(spark, folder, target), indicator)


def reconcile_totals(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Per indicator: published total against the total about to be published."""
    s = Survey(spark, folder)
    return rec.reconcile_totals(s.diff(target), s.classes.imputable)


def imputation_impact(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Totals before and after imputation, for the target year and the year before."""
    return rep.imputation_impact(Survey(spark, folder).fill_inputs([target - 1, target]))


# -- publishing ---------------------------------------------------------------
def publish_requests(spark: SparkSession, folder: str, target: int = T, user: str = USER,
                     changed_only: bool = True, out: str | None = None) -> DataFrame:
    """The outbox: one request per changed cell, blanks clearing published cells; written by year."""
    return _written(Survey(spark, folder).requests(target, user, changed_only), "outbox", out, "year")


def skip_zeros(spark: SparkSession, folder: str, target: int = T, user: str = USER) -> DataFrame:
    """The outbox without zero values; clears still go out."""
    return pub.skip_zeros(Survey(spark, folder).requests(target, user))


def publish_estimate(spark: SparkSession, folder: str, target: int = T,
                     seconds_per_request: float = 0.5) -> DataFrame:
    """Requests and throttled sending time: changed cells, and every cell."""
    s = Survey(spark, folder)
    return pub.publish_estimate(s.requests(target, USER), s.entities, len(s.classes.imputable),
                                seconds_per_request)


def apply_publish(spark: SparkSession, folder: str, target: int = T, out: str | None = None) -> DataFrame:
    """Published target-year cells after the outbox is applied (an upsert by cell), as a new snapshot."""
    s = Survey(spark, folder)
    return _written(pub.published_after(s.diff(target), target), "published_snapshot", out)


def undo_run(spark: SparkSession, folder: str, run: int | None = None, user: str = USER, out: str | None = None) -> DataFrame:
    """Undo a publishing run (default: the latest): requests that restore what was public before, written as an outbox by year."""
    t = Survey(spark, folder).tables
    run = pub.latest_run(t.post_results) if run is None else run
    return _written(pub.undo_requests(t.post_results, t.kpi_values, run, user), "undo_run", out, "year")


def publish_failures(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Requests of earlier runs the server refused, written as the failure table."""
    return _written(pub.publish_failures(Survey(spark, folder).tables.post_results), "publish_failures", out)


def write_audit_log(spark: SparkSession, folder: str, target: int = T,
                    run_ts: _dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Write the run's audit file and return its lines."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    requests = Survey(spark, folder).requests(target, USER)
    out = out or new_run_folder(spark, "audit_log")
    path = pub.write_audit_log(requests, target, run_ts, out)
    return (read_audit_files(spark, path)
            .select(F.lit(path.rsplit("/", 1)[-1]).alias("file_name"), "entity_id", "indicator",
                    F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value")))


def read_audit_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Past audit files, all layouts, as one table of logged cells."""
    return _read_audit_logs(Survey(spark, folder).tables.run_logs)


def run_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per past run: year, time, layout, cells logged, sent and lost."""
    t = Survey(spark, folder).tables
    return hist.run_catalog(t.run_logs, t.post_results)


def audit_log_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Cells logged but not sent, or sent successfully but not logged."""
    t = Survey(spark, folder).tables
    return hist.audit_log_mismatches(t.run_logs, t.post_results)


def repeated_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells published successfully by several runs."""
    return pub.repeated_posts(Survey(spark, folder).tables.post_results)


def last_posted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Latest successfully published value of each cell."""
    return pub.last_posted_values(Survey(spark, folder).tables.post_results)


def latest_run_start(post_results: DataFrame) -> _dt.datetime | None:
    """Start (first post) of the most recent run in the request history: one scalar."""
    runs = post_results.groupBy("log_id").agg(F.min("posted_at").alias("start"), F.max("posted_at").alias("end"))
    row = runs.agg(F.max_by("start", "end").alias("s")).collect()[0]
    return row["s"]


def publish_resume(spark: SparkSession, folder: str, target: int = T, user: str = USER,
                   run_start: _dt.datetime | None = None) -> DataFrame:
    """Requests still to send after a stop; default start: the latest recorded run's."""
    s = Survey(spark, folder)
    start = run_start or latest_run_start(s.tables.post_results) or _dt.datetime(1970, 1, 1)
    return pub.publish_resume(s.requests(target, user), s.tables.post_results, start)


def published_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cells where the API's published value differs from the last successful post."""
    s = Survey(spark, folder)
    return hist.published_drift(s.tables.post_results, s.tables.kpi_values, s.entities, s.classes.imputable,
                                s.spec)


def published_estimate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far estimates that were public before an entity reported were off."""
    s = Survey(spark, folder)
    return hist.published_estimate_errors(s.tables.kpi_values, s.entities, s.classes.imputable, s.spec)


def published_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each published value with the time it was valid."""
    s = Survey(spark, folder)
    return hist.published_history(s.tables.kpi_values, s.spec)


# -- reports ------------------------------------------------------------------
def status_counts(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Per metadata indicator and year: true, false and missing panel rows."""
    s = Survey(spark, folder)
    years = list(range(target - 3, target + 1))
    return rep.status_counts(s.panel_text(years), s.classes.metadata, years)


def status_matrix(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Status counts as one row per indicator, priority indicators first."""
    s = Survey(spark, folder)
    years = list(range(target - 3, target + 1))
    counts = rep.status_counts(s.panel_text(years), s.classes.metadata, years)
    return rep.status_matrix(counts, s.classes.metadata, years, s.spec)


def cumulative_submissions(spark: SparkSession, folder: str,
                           years: Sequence[int] = tuple(range(2020, 2024))) -> DataFrame:
    """Running count of submissions per reporting year by month of submission."""
    s = Survey(spark, folder)
    dates = list(s.spec.submission_dates)
    return rep.cumulative_submissions(s.observations(dates, list(years)), dates, list(years))


def reporting_coverage(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Per year and indicator: registered entities, reporters and the share."""
    s = Survey(spark, folder)
    years = list(years or s.spec.years)
    codes = s.classes.imputable + [s.spec.submitted_flag]
    return rep.reporting_coverage(s.entities, s.numbers(codes, years), s.classes.imputable, years, s.spec)


def imputation_share_by_zone(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Per zone and indicator: reported, imputed and missing target-year cells."""
    s = Survey(spark, folder)
    return rep.imputation_share_by_zone(s.imputed(target), s.entities)


def zone_totals_published(spark: SparkSession, folder: str, years: Sequence[int] | None = None) -> DataFrame:
    """Per zone, year and indicator: published total against reported total, for regional review."""
    s = Survey(spark, folder)
    return rec.zone_totals_published(s.tables.kpi_values, s.entities, s.classes.imputable,
                                     s.spec.years if years is None else list(years), s.spec)


def carry_age(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Carried target-year cells with the year their value came from and its age."""
    return rep.carry_age(Survey(spark, folder).fill_inputs([target]))


def imputation_sources_by_year(spark: SparkSession, folder: str,
                               years: Sequence[int] = tuple(range(2019, 2024))) -> DataFrame:
    """Per year and indicator: cells reported, filled by mean, carried or missing."""
    return rep.imputation_sources_by_year(imp.impute(Survey(spark, folder).fill_inputs(list(years))))


def override_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Standing overrides whose cell has since received a reported value."""
    s = Survey(spark, folder)
    return hist.override_drift(s.tables.manual_overrides, s.tables.kpi_values, s.entities, s.classes.imputable,
                               s.spec)


def entity_reporting_streaks(spark: SparkSession, folder: str, target: int = T) -> DataFrame:
    """Per registered entity: years reported, the latest one, and years silent up to the target."""
    s = Survey(spark, folder)
    return hist.entity_reporting_streaks(s.panel(indicators=s.classes.imputable), target)


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Cells first landed more than a year after their reporting year closed."""
    return hist.late_reports(Survey(spark, folder).tables.kpi_values)


def value_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose landed value changed between fetches."""
    return hist.value_revisions(Survey(spark, folder).tables.kpi_values)


def registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Name, zone and country changes between registry fetches."""
    return hist.registry_changes(Survey(spark, folder).tables.entity_pages)


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint and indicator: repeated landings and the busiest entity."""
    return hist.duplicate_landings(Survey(spark, folder).tables.kpi_values)
