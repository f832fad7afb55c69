"""Whole runs: from landed tables to written outbox, audit file and side tables.

Each run writes into a new folder under the session's shared folder (or an
``out`` folder given by the caller), never over its inputs.  Intermediate
tables are written and read back, which cuts lineage and lets several
outputs share one computation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.operators import impute as imp
from panelfill.operators import panel as pnl
from panelfill.operators import prepare as prep
from panelfill.operators import publish as pub
from panelfill.operators import reconcile as rec
from panelfill.plans.ingest import IncrementalObservations
from panelfill.plans.survey import Survey
from panelfill.session import new_run_folder, save_table
from panelfill.sources.failures import scan_failures
from panelfill.sources.observations import scan_numbers
from panelfill.spec import DEFAULT_SPEC

T = DEFAULT_SPEC.target
USER = "imputation"


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _save(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    return save_table(df, path, partition_by)


def _quarantine(s: Survey) -> DataFrame:
    codes = [c for c, t in s.classes.types.items() if t in ("number", "flag")]
    extra = (s.tables.codebook.where(F.col("kpi_type").isin("number", "flag")).select("kpi_code").collect())
    return pnl.coerce_numeric_cells(s.tables.kpi_values, sorted(set(codes) | {r[0] for r in extra}), s.spec)


def _ingest(s: Survey, years: Sequence[int], out: str, observations: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write failures, quarantine, entity table, current cells and reported panel; return (entities, panel, cells).

    The cells hold reported and published numbers, so the landed values are
    read once for the quarantine and once for all else.  With
    ``observations`` the panel comes from them and no cells are written.
    """
    _save(scan_failures(s.tables.kpi_requests, s.tables.entity_pages), f"{out}/failures")
    _save(_quarantine(s), f"{out}/quarantine")
    entities = _save(s.entities, f"{out}/entities")
    loaded = s.classes.loaded
    cells = observations
    if cells is None:
        codes = loaded + [c + s.spec.published_suffix for c in s.classes.imputable]
        cells = _save(scan_numbers(s.tables.kpi_values, [s.spec.reported_endpoint, s.spec.published_endpoint], codes, years), f"{out}/cells")
    reported = cells if observations is not None else cells.where(F.col("endpoint") == s.spec.reported_endpoint)
    return entities, _save(pnl.load_panel(entities, reported, loaded, years), f"{out}/panel", "period"), cells


def _production(spark: SparkSession, folder: str, target: int, user: str, run_ts: _dt.datetime | None,
                out: str | None, job: str, overrides: bool, legacy: bool, zeros: bool,
                accepted_only: bool, replies: DataFrame | None = None) -> DataFrame:
    s = Survey(spark, folder)
    out = out or new_run_folder(spark, job)
    run_ts = run_ts or _now()
    years = list(range(target - s.spec.lookback, target + 1))
    entities, panel, cells = _ingest(s, years, out)

    inputs = imp.fill_inputs(entities, panel, s.classes, [target], s.spec).drop("target")
    prepared = _save(prep.prepare_target_year(imp.impute_target_year(inputs), target, s.spec), f"{out}/prepared")
    if overrides:
        _save(prep.override_report(prepared, s.tables.manual_overrides, target, s.classes.imputable),
              f"{out}/override_report")
        final = prep.apply_overrides(prepared, s.tables.manual_overrides, target, s.classes.imputable)
    else:
        final = prepared
    published = pnl.published_cells(entities, cells.where(F.col("endpoint") == s.spec.published_endpoint), s.classes.imputable, [target], s.spec)
    diff = (rec.legacy_diff_published if legacy else rec.diff_published)(final, published, target)
    requests = pub.publish_requests(diff, target, user, True, s.spec)
    if not zeros:
        requests = pub.skip_zeros(requests)
    outbox = _save(requests, f"{out}/outbox", "year").select(*pub.REQUEST_COLUMNS)
    if accepted_only:
        logged = pub.accepted_requests(outbox, s.tables.publish_replies if replies is None else replies)
    else:
        logged = outbox
    pub.write_audit_log(logged, target, run_ts, f"{out}/audit")
    return outbox


def imputation_run(spark: SparkSession, folder: str, target: int = T, user: str = USER,
                   run_ts: _dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """The weekly production run: landed tables to the outbox of changed target-year cells.

    Writes failures, quarantine, entity table, reported panel (by year),
    prepared cells, override report, outbox (by year) and the audit file.
    """
    return _production(spark, folder, target, user, run_ts, out, "imputation_run",
                       overrides=True, legacy=False, zeros=True, accepted_only=False)


def legacy_imputation_run(spark: SparkSession, folder: str, target: int = T, user: str = USER,
                          run_ts: _dt.datetime | None = None, out: str | None = None, replies: DataFrame | None = None) -> DataFrame:
    """The older run: no overrides, the older diff, audit file of the requests that ``replies`` (default: the landed ones) accept."""
    return _production(spark, folder, target, user, run_ts, out, "legacy_imputation_run",
                       overrides=False, legacy=True, zeros=True, accepted_only=True, replies=replies)


def zero_skipping_run(spark: SparkSession, folder: str, target: int = T, user: str = USER,
                      run_ts: _dt.datetime | None = None, out: str | None = None, replies: DataFrame | None = None) -> DataFrame:
    """The production run with zero values withheld; audit file of the requests that ``replies`` (default: the landed ones) accept."""
    return _production(spark, folder, target, user, run_ts, out, "zero_skipping_run",
                       overrides=True, legacy=False, zeros=False, accepted_only=True, replies=replies)


def script_imputation_run(spark: SparkSession, folder: str, target: int = T, user: str = USER,
                          out: str | None = None, replies: DataFrame | None = None) -> DataFrame:
    """Whole-column imputation over five loaded years, then every target-year cell sent.

    No overrides and no diff.  The refusals among the run's ``replies``
    (default: the landed ones) are written alongside.
    """
    s = Survey(spark, folder)
    out = out or new_run_folder(spark, "script_imputation_run")
    years = list(range(target - 4, target + 1))
    entities, panel, cells = _ingest(s, years, out)
    flags = imp.submission_flags(cells.where(F.col("endpoint") == s.spec.reported_endpoint), target, s.spec)
    imputable = panel.where(F.col("indicator").isin(s.classes.imputable))
    filled = imp.impute_whole_column(imputable, flags, s.classes, target, f"{out}/series", s.spec)
    at_target = (filled.where(F.col("period") == target)
                 .join(entities.select("entity_id"), "entity_id", "left_semi"))
    requests = at_target.select(
        F.concat(F.col("indicator"), F.lit(s.spec.published_suffix)).alias("kpicode"),
        F.lit(target).cast("int").alias("year"), F.col("entity_id").alias("don_code"),
        F.col("value").try_cast("bigint").alias("value"),
        F.when(F.col("filled") | F.col("value").isNull(), F.lit(s.spec.imputed_label))
        .otherwise(F.lit(s.spec.reported_label)).alias("source"),
        F.lit(user).alias("user"))
    outbox = _save(requests, f"{out}/outbox", "year").select(*pub.REQUEST_COLUMNS)
    _save(pub.refusals(outbox, s.tables.publish_replies if replies is None else replies), f"{out}/refused")
    return outbox


def settle_run(spark: SparkSession, folder: str, target: int = T, user: str = USER, run_ts: _dt.datetime | None = None,
               out: str | None = None) -> DataFrame:
    """Close the production run: what became of each request, an audit file of those accepted and a list of those refused."""
    s = Survey(spark, folder)
    out = out or new_run_folder(spark, "settle_run")
    settled = _save(pub.settle_requests(s.requests(target, user), s.tables.publish_replies), f"{out}/settled")
    pub.write_audit_log(settled.where("outcome = 'accepted'"), target, run_ts or _now(), f"{out}/audit")
    _save(settled.where("outcome = 'refused'"), f"{out}/refused")
    return settled


def panel_ingest(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                 out: str | None = None) -> DataFrame:
    """Whole load: entity, class, observation, failure and quarantine tables, and the panel.

    Returns the reported panel, written partitioned by year.
    """
    s = Survey(spark, folder)
    out = out or new_run_folder(spark, "panel_ingest")
    years = list(years or s.spec.years)
    _save(s.classified(), f"{out}/indicators")
    observations = _save(s.observations(None, years), f"{out}/observations")
    _, panel, _ = _ingest(s, years, out, observations)
    return panel.select("entity_id", "period", "indicator", "value", "in_registry")


def restart_ingest(spark: SparkSession, folder: str, batches: int = 3, out: str | None = None) -> DataFrame:
    """Consume the landed value records in several restartable batches.

    Batch bounds are approximate quantiles of the landing sequence; each
    batch starts a fresh job object that resumes from the last commit, as a
    restarted process would.
    """
    s = Survey(spark, folder)
    out = out or new_run_folder(spark, "restart_ingest")
    kv = s.tables.kpi_values
    qs = [i / batches for i in range(1, batches)]
    bounds = kv.agg(F.percentile_approx("row_id", qs).alias("b")).collect()[0]["b"] if qs else []
    for bound in [*bounds, None]:
        IncrementalObservations(spark, out, s.spec).consume(kv, bound)
    return IncrementalObservations(spark, out, s.spec).observations()
