"""Tracing totals and single values back: what changed them, and which records they rest on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfill.functions.values import landing_order, parse_value
from panelfill.operators.prepare import winning_overrides
from panelfill.spec import DEFAULT_SPEC, Spec


def trend_breakdown(prepared: DataFrame, years: Sequence[int]) -> DataFrame:
    """Each yearly change of an indicator's total, by what its cells were in both years.

    ``prepared`` has the cells ``entity_id, indicator, period, value, method``
    of every year and the year before it.  A cell is reported, imputed or
    missing; change between two reported values is real, the rest comes from
    gaps and fills.  Totals are exact beyond 64 bits.
    """
    method = F.col("method")
    kind = F.when(method.isin("mean", "carry"), F.lit("imputed")).otherwise(method)
    cells = prepared.select("entity_id", "indicator", "period", F.col("value").cast("decimal(38,0)").alias("now"), kind.alias("kind_now"))
    series = Window.partitionBy("entity_id", "indicator").orderBy("period")
    pairs = (cells.withColumn("before", F.lag("now").over(series)).withColumn("kind_before", F.lag("kind_now").over(series))
             .where(F.col("period").isin(list(years))))

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,0)")
    return (pairs.groupBy("period", "indicator", "kind_before", "kind_now")
            .agg(F.count("*").alias("n_entities"), total("before").alias("total_before"), total("now").alias("total_now"))
            .withColumn("change", (F.col("total_now") - F.col("total_before")).cast("decimal(38,0)")))


def current_records(kpi_values: DataFrame, indicators: Sequence[str], years: Sequence[int], spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Per reported cell its current number, and the landed row that gives it: ``record_id`` and ``recorded_at``."""
    rows = kpi_values.where((F.col("endpoint") == spec.reported_endpoint) & F.col("doncode").isNotNull() & F.col("value").isNotNull()
                            & F.col("kpi_code").isin(list(indicators)) & F.col("kpi_year").isin([float(y) for y in years]))
    order = landing_order()
    return (rows.groupBy(F.col("doncode").alias("entity_id"), F.col("kpi_year").cast("int").alias("period"), F.col("kpi_code").alias("indicator"))
            .agg(F.max_by(parse_value("value"), order).alias("value"), F.max_by("row_id", order).alias("record_id"),
                 F.max_by("fetched_at", order).alias("recorded_at")))


def value_lineage(imputed: DataFrame, records: DataFrame, manual_overrides: DataFrame, target: int, indicators: Sequence[str]) -> DataFrame:
    """Every record that a target-year value rests on.

    ``imputed`` has the target cells with ``method`` and ``carry_period``;
    ``records`` the current records that they were imputed from.  A cell with
    an override rests on that alone, a reported one on its own record, a mean
    on those of all years that enter it, a carried value on the one it came from.
    """
    cell = ["entity_id", "indicator"]
    winners = winning_overrides(manual_overrides, target, indicators)
    corrected = (winners.join(imputed.select(*cell), cell, "left_semi")
                 .select(*cell, F.lit("override").alias("method"), F.col("override_id").alias("record_id"), F.lit(target).cast("int").alias("period"),
                         F.col("entered_at").alias("recorded_at"), F.col("override_value").cast("double").alias("value")))
    method, period = F.col("method"), F.col("period")
    rests_on = ((method == "reported") & (period == target) | (method == "mean") & (period < target)
                | (method == "carry") & (period == F.col("carry_period")))
    landed = (imputed.select(*cell, "method", "carry_period").where("method != 'missing'").join(winners.select(*cell), cell, "left_anti")
              .join(records.where("value is not null"), cell).where(rests_on))
    columns = [*cell, "method", "record_id", "period", "recorded_at", "value"]
    return landed.select(*columns).unionByName(corrected.select(*columns))
