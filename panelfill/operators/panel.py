"""The reported panel: entity x year grid, long and wide forms, published values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.functions.naming import base_name, row_key
from panelfill.functions.values import flag_value, is_number_text, to_publish_value
from panelfill.sources.codebook import IndicatorClasses
from panelfill.sources.observations import scan_numbers
from panelfill.spec import DEFAULT_SPEC, Spec


def literal_array(values: Iterable) -> Column:
    """A literal array column; used to expand rows without a join."""
    return F.array(*[F.lit(v) for v in values])


def period_indicator_grid(spark: SparkSession, years: Sequence[int], indicators: Sequence[str]) -> DataFrame:
    """Every year with every indicator, a table of a few hundred rows."""
    combos = F.array(*[F.struct(F.lit(y).cast("int").alias("period"), F.lit(k).alias("indicator"))
                       for y in years for k in indicators])
    return spark.range(1).select(F.inline(combos))


def entity_period_grid(entities: DataFrame, years: Sequence[int] = DEFAULT_SPEC.years) -> DataFrame:
    """Every registered entity in every year, with its row key, zone and country.

    The years are a short literal list, so each entity row is expanded in
    place with ``explode``; no join and no shuffle.
    """
    return (entities.select("entity_id", "zone", "country",
                            F.explode(literal_array(years)).alias("period"))
            .select("entity_id", F.col("period").cast("int").alias("period"),
                    row_key("entity_id", "period").alias("row_key"), "zone", "country"))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Union by column name; a column absent from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def unpivot_cells(wide: DataFrame, ids: Sequence[str], indicators: Sequence[str],
                  value: str = "value") -> DataFrame:
    """Wide to long: one row per id and indicator, blank cells included."""
    return wide.unpivot(list(ids), list(indicators), "indicator", value)


def complete_panel(grid: DataFrame, wide: DataFrame, keys: Sequence[str] = ("entity_id", "period")) -> DataFrame:
    """Full outer join of the entity grid with the wide reported rows.

    Silent registered entities keep their grid rows; reporters missing from
    the registry keep their code with ``in_registry`` false.
    """
    return (grid.join(wide, list(keys), "full")
            .withColumn("in_registry", F.coalesce(F.col("in_registry"), F.lit(False))))


def load_panel(entities: DataFrame, observations: DataFrame, indicators: Sequence[str],
               years: Sequence[int] = DEFAULT_SPEC.years, column: str = "value") -> DataFrame:
    """The reported panel in long form: one row per pair and indicator, value or NULL.

    Every registered entity gets every year; an unregistered code gets the
    years it reported.  Indicators nothing was landed for are still rows.

    Built as pivot -> full outer join -> unpivot: the cells are pivoted to
    one row per (entity, year), joined with the registered grid on the same
    keys (so the pivot's partitioning is reused), and expanded back to one
    row per indicator.  The landed values are scanned once.  ``column``
    picks what the cells carry: the parsed ``value`` or the current text
    ``raw``.
    """
    codes = list(indicators)
    obs = observations.where(F.col("indicator").isin(codes) & F.col("period").isin(list(years)))
    wide = obs.groupBy("entity_id", "period").agg(
        *[F.max(F.when(F.col("indicator") == k, F.col(column))).alias(k) for k in codes])
    registered = entities.select("entity_id", F.explode(literal_array([int(y) for y in years])).alias("period"),
                                 F.lit(True).alias("in_registry"))
    panel = unpivot_cells(complete_panel(registered, wide), ["entity_id", "period", "in_registry"], codes, column)
    return panel.select("entity_id", "period", "indicator", column, "in_registry")


def _typed_cell(classes: IndicatorClasses, code: str) -> Column:
    kind = classes.kind(code)
    if kind == "flag":
        return flag_value("value")
    if kind in ("date", "text"):
        return F.col("raw")
    return F.col("value")


def pivot_first(observations: DataFrame, classes: IndicatorClasses) -> DataFrame:
    """Wide reported panel: one row per (entity, year), one typed column per indicator.

    Measures are doubles, flags 1/0/NULL, dates their current text.  Cells
    are unique per (entity, year, indicator), so a conditional ``max`` per
    column is the pivot; an indicator never landed is an all-NULL column.
    """
    codes = classes.loaded
    cols = []
    for code in codes:
        kind = classes.kind(code)
        dtype = "int" if kind == "flag" else ("string" if kind in ("date", "text") else "double")
        cols.append(F.max(F.when(F.col("indicator") == code, _typed_cell(classes, code))).cast(dtype).alias(code))
    return (observations.where(F.col("indicator").isin(codes))
            .groupBy("entity_id", "period").agg(*cols))


def load_published(entities: DataFrame, kpi_values: DataFrame, indicators: Sequence[str],
                   periods: Sequence[int], spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Published value per registered entity, year and indicator, NULL when never published.

    Published codes carry the suffix; the current text is read like a
    reported one and truncated to an integer.  No other year stands in.
    """
    codes = [c + spec.published_suffix for c in indicators]
    published = scan_numbers(kpi_values, [spec.published_endpoint], codes, periods)
    return published_cells(entities, published, indicators, periods, spec)


def published_cells(entities: DataFrame, published_observations: DataFrame, indicators: Sequence[str],
                    periods: Sequence[int], spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """The registered entity x year x indicator grid with the current published value."""
    published = (published_observations
                 .where(F.col("indicator").endswith(spec.published_suffix) & F.col("period").isin(list(periods)))
                 .select("entity_id", "period", base_name("indicator", spec.published_suffix).alias("indicator"),
                         to_publish_value("value").alias("current")))
    combos = F.array(*[F.struct(F.lit(p).cast("int").alias("period"), F.lit(k).alias("indicator"))
                       for p in periods for k in indicators])
    grid = entities.select("entity_id", F.inline(combos))
    return (grid.join(published, ["entity_id", "period", "indicator"], "left")
            .select("entity_id", "period", "indicator", "current"))


def coerce_numeric_cells(kpi_values: DataFrame, checked_codes: Sequence[str],
                         spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Landed reported values that are not numbers, one row per landed row.

    ``checked_codes`` are the codebook's number and flag indicators; padded
    numbers parse and are not listed.
    """
    return (kpi_values.where((F.col("endpoint") == spec.reported_endpoint) & F.col("value").isNotNull()
                             & F.col("kpi_code").isin(list(checked_codes)))
            .where(~is_number_text("value"))
            .select("row_id", "doncode", "kpi_code", "kpi_year", "value", "fetched_at"))


def coerce_numeric_columns(observations: DataFrame) -> DataFrame:
    """Per indicator: cells with text, cells whose text does not parse, and the verdict."""
    has_text = F.col("raw").isNotNull()
    return (observations.groupBy("indicator")
            .agg(F.count_if(has_text).alias("n_cells"),
                 F.count_if(has_text & ~is_number_text("raw")).alias("n_bad"))
            .select("indicator", "n_cells", "n_bad", (F.col("n_bad") == 0).alias("numeric")))


def unregistered_reporters(kpi_values: DataFrame, entities: DataFrame,
                           spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Codes that send reported values but are not in the registry.

    Rows are first reduced to cells (combined map-side), so only cells meet
    the registry in the anti join.
    """
    cells = (kpi_values.where((F.col("endpoint") == spec.reported_endpoint) & F.col("doncode").isNotNull())
             .groupBy("doncode", "kpi_year", "kpi_code")
             .agg(F.count("*").alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")))
    outsiders = cells.join(entities.select(F.col("entity_id").alias("doncode")), "doncode", "left_anti")
    return (outsiders.groupBy(F.col("doncode").alias("entity_id"))
            .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count("*").alias("n_cells"),
                 F.min("first").alias("first_fetched"), F.max("last").alias("last_fetched"),
                 F.sort_array(F.collect_set(F.col("kpi_year").cast("int"))).alias("years")))


def namesake_entities(entities: DataFrame) -> DataFrame:
    """Trimmed names carried by two or more registered entities, with their sorted ids."""
    return (entities.where(F.col("entity_name").isNotNull())
            .groupBy(F.trim("entity_name").alias("entity_name"))
            .agg(F.count("*").alias("n_entities"), F.sort_array(F.collect_list("entity_id")).alias("entity_ids"))
            .where(F.col("n_entities") >= 2))
