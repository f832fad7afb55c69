"""Comparison of the prepared cells with what is published, and review listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.functions.arith import null_aware_delta, percent_change
from panelfill.functions.naming import base_name
from panelfill.functions.values import current_text, parse_value, to_publish_value
from panelfill.operators.panel import literal_array
from panelfill.spec import DEFAULT_SPEC, Spec


def _current(published: DataFrame, target: int) -> DataFrame:
    return (published.where(F.col("period") == target)
            .select("entity_id", "indicator", "current"))


def diff_published(final: DataFrame, published: DataFrame, target: int) -> DataFrame:
    """Mark each cell changed or not; missing equals missing, zero differs from missing."""
    return (final.join(_current(published, target), ["entity_id", "indicator"], "left")
            .select("entity_id", "indicator", F.col("value").alias("new"), "current", "source",
                    (~F.col("value").eqNullSafe(F.col("current"))).alias("changed")))


def diff_carried(final: DataFrame) -> DataFrame:
    """The diff of final cells that already carry their published ``current`` (and ``previous``).

    Same result as ``diff_published`` with no join: the published values
    were gathered in the same aggregation as the fill inputs.
    """
    return final.select("entity_id", "indicator", F.col("value").alias("new"), "current", "source",
                        (~F.col("value").eqNullSafe(F.col("current"))).alias("changed"), "method", "previous")


def legacy_diff_carried(final: DataFrame) -> DataFrame:
    """The older diff over final cells that carry ``current``; see ``legacy_diff_published``."""
    seen = (final.groupBy("indicator").agg(F.count("current").alias("n")).where(F.col("n") > 0)
            .select("indicator"))
    cleared = (F.col("method") == "override") & F.col("value").isNull()
    return (final.join(F.broadcast(seen), "indicator", "left_semi")
            .select("entity_id", "indicator", F.col("value").alias("new"), "current", "source",
                    ((~F.col("value").eqNullSafe(F.col("current"))) | cleared).alias("changed")))


def legacy_diff_published(final: DataFrame, published: DataFrame, target: int) -> DataFrame:
    """The older diff: indicators never published for the year are skipped, and a
    cell cleared by an override always counts as changed."""
    current = _current(published, target)
    seen = current.groupBy("indicator").agg(F.count("current").alias("n")).where(F.col("n") > 0)
    cleared = (F.col("method") == "override") & F.col("value").isNull()
    return (final.join(F.broadcast(seen.select("indicator")), "indicator", "left_semi")
            .join(current, ["entity_id", "indicator"], "left")
            .select("entity_id", "indicator", F.col("value").alias("new"), "current", "source",
                    ((~F.col("value").eqNullSafe(F.col("current"))) | cleared).alias("changed")))


def change_preview(diff: DataFrame, published: DataFrame | None, target: int, changed_only: bool = True) -> DataFrame:
    """Changed cells with new, current, null-aware delta and last year's published value.

    With ``published`` None the diff must carry ``previous`` already.
    """
    rows = diff.where(F.col("changed")) if changed_only else diff
    if published is not None:
        previous = (published.where(F.col("period") == target - 1)
                    .select("entity_id", "indicator", F.col("current").alias("previous")))
        rows = rows.join(previous, ["entity_id", "indicator"], "left")
    return rows.select("entity_id", "indicator", "new", "current",
                       null_aware_delta(F.col("new"), F.col("current")).alias("delta"), "previous")


def material_changes(preview: DataFrame, indicator: str | None = None) -> DataFrame:
    """Drop changes where new and current are both blank or zero."""
    rows = preview if indicator is None else preview.where(F.col("indicator") == indicator)
    trivial = (F.coalesce(F.col("new"), F.lit(0)) == 0) & (F.coalesce(F.col("current"), F.lit(0)) == 0)
    return rows.where(~trivial)


def indicator_totals(cells: DataFrame, indicators: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum per listed indicator of each column, blanks ignored; an all-blank sum is 0."""
    sums = cells.groupBy("indicator").agg(*[F.sum(c).alias(c) for c in columns])
    listed = cells.sparkSession.range(1).select(F.explode(literal_array(indicators)).alias("indicator"))
    return (listed.join(sums, "indicator", "left")
            .select("indicator", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]))


def reconcile_totals(diff: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Per indicator: published total, new total, difference and percent change."""
    totals = indicator_totals(diff, indicators, ["current", "new"])
    p, n = F.col("current"), F.col("new")
    return totals.select("indicator", p.alias("published_total"), n.alias("new_total"),
                         (n - p).alias("difference"), percent_change(n, p).alias("percent"))


def value_jumps(diff: DataFrame, factor: float = 10.0) -> DataFrame:
    """Cells whose value is more than ``factor`` times above or below last year's published value.

    A review of likely entry errors (a misplaced decimal, a total typed in
    thousands) before release.  ``diff`` carries ``new``, ``previous`` (last
    year's published value), ``method`` and ``changed``.  Cells missing either
    value are not compared; zero against a non-zero value is a jump, zero
    against zero is not.  ``ratio`` is ``new / previous``, NULL for a zero
    ``previous``.  A narrow projection of the diff: no join, no shuffle.
    """
    new, prev = F.col("new").cast("double"), F.col("previous").cast("double")
    jump = (F.abs(new) > F.abs(prev) * factor) | (F.abs(prev) > F.abs(new) * factor)
    return (diff.where(F.col("new").isNotNull() & F.col("previous").isNotNull() & jump)
            .select("entity_id", "indicator", "method", "new", "previous",
                    F.try_divide(new, prev).alias("ratio"), "changed"))


def zone_totals_published(kpi_values: DataFrame, entities: DataFrame, indicators: Sequence[str],
                          years: Sequence[int], spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Per zone, year and indicator: the published total against the reported total.

    Registered entities only, grouped by their registry zone (a missing zone
    is its own group).  Both values of a cell are its current text, parsed
    and truncated toward zero as when publishing, so a reported cell that
    was published unchanged adds the same amount to both totals.
    ``n_mismatch`` counts cells whose two values differ (one of them missing
    included): imputed or overridden cells, and reports revised after
    publishing.

    Reported and published rows are read in one scan and meet in one
    aggregation keyed by entity, year and base code, so no join pairs them;
    the aggregation combines map-side, so an entity that re-saves its cells
    many times adds no skew.  The zone grid is expanded per zone row from a
    literal list of years and indicators.
    """
    rep, pub, suffix = spec.reported_endpoint, spec.published_endpoint, spec.published_suffix
    pub_codes = [c + suffix for c in indicators]
    endpoint, code = F.col("endpoint"), F.col("kpi_code")
    is_rep = (endpoint == rep) & code.isin(list(indicators))
    is_pub = (endpoint == pub) & code.isin(pub_codes)
    rows = kpi_values.where(endpoint.isin(rep, pub) & code.isin(list(indicators) + pub_codes)
                            & F.col("doncode").isNotNull()
                            & F.col("kpi_year").isin([float(y) for y in years]) & (is_rep | is_pub))
    value = F.col("value")
    cells = (rows.groupBy("doncode", "kpi_year", base_name(code, suffix).alias("indicator"))
             .agg(current_text(F.when(is_rep, value)).alias("rep_raw"),
                  current_text(F.when(is_pub, value)).alias("pub_raw"))
             .select(F.col("doncode").alias("entity_id"), F.col("kpi_year").cast("int").alias("period"),
                     "indicator", to_publish_value(parse_value("rep_raw")).alias("reported"),
                     to_publish_value(parse_value("pub_raw")).alias("published")))
    r, p = F.col("reported"), F.col("published")
    zero = F.lit(0).cast("bigint")
    sums = (cells.join(entities.select("entity_id", "zone"), "entity_id")
            .groupBy("zone", "period", "indicator")
            .agg(F.count(r).alias("n_reported"), F.coalesce(F.sum(r), zero).alias("reported_total"),
                 F.count(p).alias("n_published"), F.coalesce(F.sum(p), zero).alias("published_total"),
                 F.count_if(~r.eqNullSafe(p)).alias("n_mismatch")))
    combos = F.array(*[F.struct(F.lit(y).cast("int").alias("period"), F.lit(k).alias("indicator"))
                       for y in years for k in indicators])
    grid = (entities.groupBy("zone").agg(F.count("*").alias("n_entities"))
            .select("zone", "n_entities", F.inline(combos)))
    s = sums.alias("s")
    g = grid.alias("g")
    on = (F.col("g.zone").eqNullSafe(F.col("s.zone")) & (F.col("g.period") == F.col("s.period"))
          & (F.col("g.indicator") == F.col("s.indicator")))
    counts = ["n_reported", "reported_total", "n_published", "published_total", "n_mismatch"]
    out = g.join(s, on, "left").select("g.zone", "g.period", "g.indicator", "g.n_entities",
                                      *[F.coalesce(F.col(f"s.{c}"), zero).alias(c) for c in counts])
    return out.select("zone", "period", "indicator", "n_entities", "n_reported", "reported_total", "n_published",
                      "published_total", (F.col("published_total") - F.col("reported_total")).alias("difference"),
                      "n_mismatch")
