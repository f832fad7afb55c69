"""Gap filling by indicator class.

The rules (for a target year T and a lookback of three years):

* reach: a missing value of a report that was not submitted gets the mean of
  the entity's reported values in T-3..T-1;
* finance: a missing value of a report that was not submitted gets the latest
  reported value in T-3..T-1;
* governance: a missing value gets the latest reported value in T-3..T-1
  unless both the report and its governance section were submitted.

A NULL flag counts as "not submitted"; zero is a reported value; only
reported values feed fills, so filled values never feed later years.

``fill_inputs`` gathers everything the rules need in one row per entity: its
cells, of which there are at most a few hundred, meet its registration in one
shuffle.  The series of an indicator and the flags are then picked out within
the row for every target year, so no flag is copied to each indicator before a
shuffle and several target years cost no more than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfill.functions.values import flag_value, to_publish_value
from panelfill.operators.panel import literal_array, union_batches
from panelfill.session import save_table
from panelfill.sources.codebook import IndicatorClasses
from panelfill.spec import DEFAULT_SPEC, Spec

CELLS = "array<struct<code:int,period:int,value:double>>"


def class_of(classes: IndicatorClasses, indicator: Column | str = "indicator") -> Column:
    """The indicator's class, looked up in a literal map."""
    pairs = classes.pairs(("reach", "governance", "finance", "metadata"))
    lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv]) if pairs else F.create_map()
    col = F.col(indicator) if isinstance(indicator, str) else indicator
    return F.try_element_at(lookup, col) if pairs else F.lit(None).cast("string")


def fill_inputs(entities: DataFrame, observations: DataFrame, classes: IndicatorClasses,
                targets: Sequence[int], spec: Spec = DEFAULT_SPEC,
                forced: DataFrame | None = None, with_published: bool = False) -> DataFrame:
    """Per registered entity, imputable indicator and target year: the fill inputs.

    Columns: ``entity_id, indicator, target, class, reported, mean, carry,
    submitted, gov_submitted, forced``.  ``reported`` is the value at the
    target, ``mean`` the average and ``carry`` the latest of the values in
    the lookback years before it (``carry_period`` its year), ``submitted``/``gov_submitted`` the flags
    at the target (1, 0 or NULL).  ``forced`` marks entities of ``forced``
    (a DataFrame with ``entity_id``) whose gaps are filled whatever the flags.

    With ``with_published`` the observations carry an ``endpoint`` column and
    hold published cells too (codes with the published suffix); ``current``
    is then the published value at the target and ``previous`` the one of
    the year before, both truncated, so a diff needs no second scan or join.
    """
    targets = sorted(set(int(t) for t in targets))
    indicators, lookback = classes.imputable, spec.lookback
    codes = indicators + [spec.submitted_flag, spec.section_flag]
    known = F.col("indicator").isin(codes)
    if with_published:
        published = [k + spec.published_suffix for k in indicators]
        known = (((F.col("endpoint") == spec.reported_endpoint) & known)
                 | ((F.col("endpoint") == spec.published_endpoint) & F.col("indicator").isin(published)))
        codes = codes + published
    # A code travels as its place in the list, which is much shorter.
    cell = F.struct(F.array_position(literal_array(codes), F.col("indicator")).cast("int").alias("code"),
                    F.col("period").cast("int").alias("period"), F.col("value").cast("double").alias("value"))
    cells = (observations.where(known & F.col("value").isNotNull() & F.col("period").between(targets[0] - lookback, targets[-1]))
             .select("entity_id", cell.alias("cell")))
    rows = union_batches(cells, entities.select("entity_id", F.lit(True).alias("registered")),
                         *([] if forced is None else [forced.select("entity_id", F.lit(True).alias("forced"))]))
    if forced is None:
        rows = rows.withColumn("forced", F.lit(False))
    # A row grows to one per indicator and target, so partitions that are small before that must not be merged by
    # their size; Spark keeps a given number of them.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entity = (rows.repartition(parts, "entity_id").groupBy("entity_id")
              .agg(F.max("registered").alias("registered"), F.coalesce(F.max("forced"), F.lit(False)).alias("forced"),
                   F.collect_list("cell").alias("cells"))
              .where(F.col("registered")))

    def of(code):
        return F.filter("cells", lambda c: c["code"] == code)

    n = len(indicators)
    series = F.transform(literal_array(indicators), lambda k, i: F.struct(
        k.alias("indicator"), of(i + 1).alias("own"), (of(i + n + 3) if with_published else F.array().cast(CELLS)).alias("public")))
    each = (entity.select("entity_id", "forced", of(n + 1).alias("reports"), of(n + 2).alias("sections"), F.inline(series))
            .withColumn("target", F.explode(literal_array(targets))))

    target = F.col("target")

    def at(array, year, read=lambda v: v):
        return F.array_max(F.transform(F.filter(array, lambda c: c["period"] == year), lambda c: read(c["value"])))

    before = F.filter("own", lambda c: (c["period"] < target) & (c["period"] >= target - lookback))
    total = F.aggregate(before, F.lit(0.0), lambda s, c: s + c["value"])
    latest = F.array_max(F.transform(before, lambda c: F.struct(c["period"].alias("period"), c["value"].alias("value"))))
    return each.select("entity_id", "indicator", "target", class_of(classes).alias("class"), at("own", target).alias("reported"),
                       (total / F.nullif(F.size(before), F.lit(0))).alias("mean"), latest["value"].alias("carry"),
                       latest["period"].alias("carry_period"), at("reports", target, flag_value).alias("submitted"),
                       at("sections", target, flag_value).alias("gov_submitted"), "forced",
                       at("public", target, to_publish_value).alias("current"), at("public", target - 1, to_publish_value).alias("previous"))


def submission_flags(observations: DataFrame, target: int, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """``entity_id, submitted, gov_submitted`` at a year: 1, 0 or NULL, for every entity with either flag."""
    def flag(code):
        return F.max(F.when(F.col("indicator") == code, flag_value("value")))
    rows = observations.where((F.col("period") == target) & F.col("indicator").isin(spec.submitted_flag, spec.section_flag))
    return rows.groupBy("entity_id").agg(flag(spec.submitted_flag).alias("submitted"), flag(spec.section_flag).alias("gov_submitted"))


def not_submitted(flag: str = "submitted") -> Column:
    """A flag that is not exactly 1; NULL counts as not submitted."""
    return ~F.col(flag).eqNullSafe(1)


def both_submitted() -> Column:
    return F.col("submitted").eqNullSafe(1) & F.col("gov_submitted").eqNullSafe(1)


def eligible() -> Column:
    """Whether a missing cell may be filled under its class's submission rule."""
    cls = F.col("class")
    by_flags = (F.when(cls.isin("reach", "finance"), not_submitted())
                .when(cls == "governance", ~both_submitted())
                .otherwise(F.lit(False)))
    return F.col("reported").isNull() & (by_flags | F.col("forced"))


def impute_rule() -> tuple[Column, Column]:
    """(value, method) of the class rules: 'reported', 'mean', 'carry' or 'missing'."""
    ok = eligible()
    cls = F.col("class")
    method = (F.when(F.col("reported").isNotNull(), F.lit("reported"))
              .when(ok & (cls == "reach") & F.col("mean").isNotNull(), F.lit("mean"))
              .when(ok & cls.isin("governance", "finance") & F.col("carry").isNotNull(), F.lit("carry"))
              .otherwise(F.lit("missing")))
    value = (F.when(method == "reported", F.col("reported"))
             .when(method == "mean", F.col("mean"))
             .when(method == "carry", F.col("carry")))
    return value, method


def impute(inputs: DataFrame) -> DataFrame:
    """Apply the class rules to fill inputs: adds ``value`` and ``method``."""
    value, method = impute_rule()
    return inputs.withColumn("value", value).withColumn("method", method)


def impute_target_year(inputs: DataFrame) -> DataFrame:
    """Every registered entity's target-year value per imputable indicator, with the method."""
    return impute(inputs).select("entity_id", "indicator", "class", "reported", "value", "method")


def eligibility(inputs: DataFrame) -> DataFrame:
    """Per registered entity and imputable indicator: flags, missing, eligible."""
    return inputs.select("entity_id", "indicator", "class", "submitted", "gov_submitted",
                         F.col("reported").isNull().alias("missing"), eligible().alias("eligible"))


def _single_rule(inputs: DataFrame, classes_kept: Sequence[str], when: Column, fill: Column) -> DataFrame:
    filled = F.col("reported").isNull() & when & fill.isNotNull()
    return (inputs.where(F.col("class").isin(list(classes_kept)))
            .select("entity_id", "indicator", "reported",
                    F.when(filled, fill).otherwise(F.col("reported")).alias("value"),
                    filled.alias("filled")))


def fill_trailing_mean(inputs: DataFrame) -> DataFrame:
    """Reach only: gaps of non-submitted reports get the mean of the prior years."""
    return _single_rule(inputs, ["reach"], not_submitted(), F.col("mean"))


def fill_forward(inputs: DataFrame) -> DataFrame:
    """Governance and finance: gaps of non-submitted reports carry the latest prior value."""
    return _single_rule(inputs, ["governance", "finance"], not_submitted(), F.col("carry"))


def fill_section_gap(inputs: DataFrame) -> DataFrame:
    """Governance: carry forward when the report was submitted but its section was not."""
    when = F.col("submitted").eqNullSafe(1) & not_submitted("gov_submitted")
    return _single_rule(inputs, ["governance"], when, F.col("carry"))


def _group_mean_fill(value: Column, limit: int) -> tuple[Column, Column]:
    """(filled value, filled flag): the first ``limit`` gaps get the series mean."""
    series = Window.partitionBy("entity_id", "indicator")
    running = series.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = F.sum(F.when(value.isNull(), 1).otherwise(0)).over(running)
    mean = F.avg(value).over(series)
    filled = value.isNull() & (gaps <= limit) & mean.isNotNull()
    return F.when(filled, mean).otherwise(value), filled


def fill_group_mean(panel: DataFrame, limit: int = DEFAULT_SPEC.lookback) -> DataFrame:
    """Each series' first ``limit`` gaps in year order get its mean over all loaded years.

    Later years count in the mean too.  ``panel`` is long
    (``entity_id, period, indicator, value``) and holds every loaded year of
    each series; a series has one row per year, so windows stay small.
    """
    value, filled = _group_mean_fill(F.col("value"), limit)
    return panel.select("entity_id", "period", "indicator", value.alias("value"), filled.alias("filled"))


def _carry_limited(cells: Column, limit: int) -> Column:
    """Fills the 1st..limit-th gap after a value with it; ``cells`` are a series' values in year order."""
    def fill(value, at):
        recent = F.slice(cells, F.greatest(at + 1 - limit, F.lit(1)), F.least(at, F.lit(limit)))
        return F.coalesce(value, F.try_element_at(F.filter(recent, lambda v: v.isNotNull()), F.lit(-1)))
    return F.transform(cells, fill)


def _mean_limited(cells: Column, limit: int) -> Column:
    """Fills the first ``limit`` gaps of a series with the mean of its values."""
    given = F.filter(cells, lambda v: v.isNotNull())
    mean = F.aggregate(given, F.lit(0.0), lambda s, v: s + v) / F.nullif(F.size(given), F.lit(0))
    gaps = lambda at: F.size(F.filter(F.slice(cells, F.lit(1), at + 1), lambda v: v.isNull()))
    return F.transform(cells, lambda v, at: F.coalesce(v, F.when(gaps(at) <= limit, mean)))


def impute_whole_column(panel: DataFrame, flags_at_target: DataFrame, classes: IndicatorClasses,
                        target: int, folder: str, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Whole-column filling: one open cell at the target opens the indicator everywhere.

    ``panel`` is the long panel over the loaded years (every entity, year and
    imputable indicator); ``flags_at_target`` has ``entity_id, submitted,
    gov_submitted`` at the target.  A column is open when some entity at the
    target has it NULL and is not submitted.  Open reach columns get the
    series mean in their first ``lookback`` gaps; open governance and finance
    columns carry the latest value into the 1st..lookback-th gap after it.
    On the filled data a governance column reopens when some entity at the
    target is NULL, submitted, and its section not; it is carried again.

    A series is one row with its years in an array, so all filling happens
    within rows.  The series are written once, to ``folder``, because the two
    gates read them before they are filled.  A gate is one row per indicator
    (bounded by the codebook), so it is broadcast.
    """
    limit = spec.lookback
    years = F.sort_array(F.collect_list(F.struct("period", "value")))
    # The join deals the rows out by entity, which serves the grouping too.
    series = save_table(panel.join(flags_at_target, "entity_id", "left").groupBy("entity_id", "indicator")
                        .agg(years.alias("years"), *[F.max(c).alias(c) for c in ("submitted", "gov_submitted")]),
                        folder).withColumn("class", class_of(classes))
    at_target = lambda cells: F.exists(F.arrays_zip(F.col("years.period").alias("p"), cells.alias("v")),
                                       lambda y: (y["p"] == target) & y["v"].isNull())

    values = F.col("years.value")
    gate = series.groupBy("indicator").agg(F.bool_or(at_target(values) & not_submitted()).alias("open"))
    first = (series.join(F.broadcast(gate), "indicator").withColumn(
        "filled", F.when(F.col("open") & (F.col("class") == "reach"), _mean_limited(values, limit))
        .when(F.col("open") & F.col("class").isin("governance", "finance"), _carry_limited(values, limit)).otherwise(values)))

    reopen = (F.col("class") == "governance") & F.col("submitted").eqNullSafe(1) & not_submitted("gov_submitted")
    again = first.groupBy("indicator").agg(F.bool_or(reopen & at_target(F.col("filled"))).alias("again"))
    final = F.when(F.col("again"), _carry_limited(F.col("filled"), limit)).otherwise(F.col("filled"))
    return (first.join(F.broadcast(again), "indicator").withColumn("final", final)
            .select("entity_id", "indicator", F.inline(F.arrays_zip(F.col("years.period").alias("period"), values.alias("old"), F.col("final").alias("value"))))
            .select("entity_id", "period", "indicator", "value", (F.col("old").isNull() & F.col("value").isNotNull()).alias("filled")))
