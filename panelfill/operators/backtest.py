"""How far off the fills are: estimates for cells whose value is known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.operators.panel import period_indicator_grid
from panelfill.operators.positions import with_positions


def estimates(inputs: DataFrame) -> DataFrame:
    """Each reported cell with what its class rule would have filled in, whatever the flags.

    ``inputs`` are fill inputs.  Reach takes the mean of the earlier years,
    governance and finance their latest value; ``estimate`` is NULL without any.
    """
    estimate = F.when(F.col("class") == "reach", F.col("mean")).otherwise(F.col("carry"))
    return (inputs.where(F.col("reported").isNotNull())
            .select("entity_id", F.col("target").alias("period"), "indicator", F.col("reported").alias("actual"),
                    estimate.alias("estimate")))


def imputation_backtest(inputs: DataFrame, years: Sequence[int], indicators: Sequence[str], folder: str) -> DataFrame:
    """Per year and indicator: cells reported and tested, both totals, mean error and median percentage error.

    The medians are exact.  All cells are put in one order by year, indicator
    and error, written to ``folder``; the median is then read off at the
    middle positions of each group, so no task holds a group.
    """
    error = F.abs(F.col("estimate") - F.col("actual"))
    percent = F.when(F.col("actual") != 0, error / F.abs("actual") * 100)
    cells = estimates(inputs).select("period", "indicator", "actual", "estimate", percent.alias("percent"))
    placed = with_positions(cells, ["period", "indicator", F.col("percent").asc_nulls_last()], folder)

    tested = F.col("estimate").isNotNull()
    groups = placed.groupBy("period", "indicator").agg(
        F.count("*").alias("n_reported"), F.count("estimate").alias("n_tested"),
        F.sum(F.when(tested, F.col("actual"))).alias("actual_total"), F.sum("estimate").alias("estimate_total"),
        F.avg(error).alias("mean_error"), F.min("position").alias("start"), F.count("percent").alias("n"))
    middle = F.array_distinct(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))
    wanted = groups.where("n > 0").select(F.explode(F.transform(middle, lambda m: m + F.col("start"))).alias("position"))
    medians = (placed.join(F.broadcast(wanted), "position").groupBy("period", "indicator")
               .agg(F.avg("percent").alias("median_percent")))
    zero = F.lit(0)
    return (period_indicator_grid(inputs.sparkSession, years, indicators)
            .join(groups, ["period", "indicator"], "left").join(medians, ["period", "indicator"], "left")
            .select("period", "indicator", *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("n_reported", "n_tested")],
                    *[F.coalesce(c, zero).cast("double").alias(c) for c in ("actual_total", "estimate_total")],
                    "mean_error", "median_percent"))
