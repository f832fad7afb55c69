"""Exact positions in a total order, for tables that no single task could hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfill.session import save_table


def with_positions(df: DataFrame, order: list[Column | str], folder: str, position: str = "position") -> DataFrame:
    """``df`` with the 0-based position of each row in ``order``, written to ``folder``.

    Rows are dealt out by ranges of the order and sorted there.  The running
    id of a row holds its partition and its place in it, so only the sizes of
    the partitions, one row each, are summed up in one place.  Writing the
    table fixes the ranges before the sizes are counted.
    """
    placed = save_table(df.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn(position, F.monotonically_increasing_id()), folder)
    part = F.shiftright(position, 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    place = F.col(position).bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_start")
    return (placed.join(F.broadcast(starts), part == F.col("_part"))
            .select(*[c for c in placed.columns if c != position], place.alias(position)))
