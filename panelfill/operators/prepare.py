"""Publishable target-year cells: truncation, provenance tags, manual overrides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.functions.values import to_publish_value
from panelfill.spec import DEFAULT_SPEC, Spec


def prepare_target_year(imputed: DataFrame, target: int, spec: Spec = DEFAULT_SPEC,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Imputed cells as publishable integers tagged reported ('NSI') or imputed ('I').

    ``imputed`` has ``entity_id, indicator, value, method``.  Values are
    truncated toward zero to 64 bits; a cell that stays NULL is tagged 'I'.
    Columns named in ``keep`` ride along unchanged.
    """
    return imputed.select(
        "entity_id", F.lit(target).cast("int").alias("period"), "indicator",
        to_publish_value("value").alias("value"),
        F.when(F.col("method") == "reported", F.lit(spec.reported_label))
        .otherwise(F.lit(spec.imputed_label)).alias("source"),
        "method", *keep)


def winning_overrides(manual_overrides: DataFrame, target: int, indicators: Sequence[str]) -> DataFrame:
    """The override that stands for each cell: latest entry, ties to the larger id.

    Also counts every override given for the cell and year.
    """
    latest = F.struct("entered_at", "override_id")
    return (manual_overrides.where((F.col("year") == target) & F.col("kpi_code").isin(list(indicators)))
            .groupBy(F.col("doncode").alias("entity_id"), F.col("kpi_code").alias("indicator"))
            .agg(F.max_by(F.struct("value", "override_id", "entered_at"), latest).alias("w"),
                 F.count("*").alias("n_overrides"))
            .select("entity_id", "indicator", F.col("w.value").alias("override_value"),
                    F.col("w.override_id").alias("override_id"), F.col("w.entered_at").alias("entered_at"),
                    "n_overrides"))


def apply_overrides(prepared: DataFrame, manual_overrides: DataFrame, target: int,
                    indicators: Sequence[str]) -> DataFrame:
    """Replace cells by analysts' corrections; a NULL override clears the cell.

    Overrides for unknown entities or indicators find no cell and are
    ignored; ``source`` is kept and ``method`` becomes 'override'.  Other
    columns of ``prepared`` ride along.
    """
    winners = winning_overrides(manual_overrides, target, indicators).withColumn("matched", F.lit(True))
    matched = F.coalesce(F.col("matched"), F.lit(False))
    extra = [c for c in prepared.columns if c not in ("entity_id", "period", "indicator", "value", "source", "method")]
    return (prepared.join(winners, ["entity_id", "indicator"], "left")
            .select("entity_id", "period", "indicator",
                    F.when(matched, F.col("override_value")).otherwise(F.col("value")).alias("value"),
                    "source",
                    F.when(matched, F.lit("override")).otherwise(F.col("method")).alias("method"), *extra))


def override_report(prepared: DataFrame, manual_overrides: DataFrame, target: int,
                    indicators: Sequence[str]) -> DataFrame:
    """For each applied override: the value it replaced, the new value, the difference."""
    winners = winning_overrides(manual_overrides, target, indicators)
    return (prepared.join(winners, ["entity_id", "indicator"], "inner")
            .select("entity_id", "indicator", F.col("value").alias("old"),
                    F.col("override_value").alias("new"),
                    F.try_subtract(F.col("override_value"), F.col("value")).alias("difference"),
                    "override_id", "entered_at", "n_overrides"))
