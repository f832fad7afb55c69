"""Typed observations: the current value of each landed cell."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.functions.values import current_number, current_text, parse_value
from panelfill.spec import DEFAULT_SPEC


def value_cells(kpi_values: DataFrame, endpoint: str = DEFAULT_SPEC.reported_endpoint,
                indicators: Iterable[str] | None = None,
                years: Iterable[int] | None = DEFAULT_SPEC.years) -> DataFrame:
    """The landed rows of one endpoint with a code, restricted to codes and years.

    The restrictions are plain comparisons on scan columns, so Spark pushes
    them into the Parquet reader.
    """
    cond = (F.col("endpoint") == endpoint) & F.col("doncode").isNotNull()
    if indicators is not None:
        cond = cond & F.col("kpi_code").isin(list(indicators))
    if years is not None:
        cond = cond & F.col("kpi_year").isin([float(y) for y in years])
    return kpi_values.where(cond)


def scan_observations(kpi_values: DataFrame, indicators: Iterable[str] | None = None,
                      years: Iterable[int] | None = DEFAULT_SPEC.years,
                      endpoint: str = DEFAULT_SPEC.reported_endpoint) -> DataFrame:
    """One row per landed (entity, year, indicator): current text, parsed value, row count.

    The current text is the latest non-null text (ties to the smallest row
    id); ``value`` parses it, and ``n_rows`` counts every landed row of the
    cell, repeats and nulls included.  One aggregation, combined map-side, so
    an entity that re-saves every cell many times adds no skew.
    """
    rows = value_cells(kpi_values, endpoint, indicators, years)
    return (rows.groupBy("doncode", "kpi_year", "kpi_code")
            .agg(current_text("value", "fetched_at", "row_id").alias("raw"),
                 F.count("*").alias("n_rows"))
            .select(F.col("doncode").alias("entity_id"),
                    F.col("kpi_year").cast("int").alias("period"),
                    F.col("kpi_code").alias("indicator"),
                    "raw",
                    parse_value("raw").alias("value"),
                    "n_rows"))


def scan_numbers(kpi_values: DataFrame, endpoints: Iterable[str], indicators: Iterable[str],
                 years: Iterable[int]) -> DataFrame:
    """The current number of each cell of one or several endpoints: one scan, one hash aggregation.

    Columns: ``endpoint, entity_id, period, indicator, value``.  For jobs that
    need no text; reported and published values come together.  Endpoint, year
    and code are grouped as one number, the place of their combination in the
    given lists, because many cells meet in the memory of one task.
    """
    endpoints, indicators, years = (list(dict.fromkeys(x)) for x in (endpoints, indicators, years))
    rows = kpi_values.where(F.col("endpoint").isin(endpoints) & F.col("doncode").isNotNull()
                            & F.col("kpi_code").isin(indicators)
                            & F.col("kpi_year").isin([float(y) for y in years]))
    place, columns = F.lit(0), {}
    left = F.col("place")
    for name, values, column, kind in (("endpoint", endpoints, F.col("endpoint"), "string"),
                                       ("period", years, F.col("kpi_year").cast("int"), "int"),
                                       ("indicator", indicators, F.col("kpi_code"), "string")):
        known = F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")
        place = place * len(values) + F.array_position(known, column) - 1
        columns[name] = known, max(len(values), 1)
    for name in reversed(columns):
        known, size = columns[name]
        columns[name] = F.get(known, (left % size).cast("int")).alias(name)
        left = F.floor(left / size)
    return (rows.groupBy(F.col("doncode").alias("entity_id"), place.cast("int").alias("place")).agg(current_number().alias("value"))
            .select(columns["endpoint"], "entity_id", columns["period"], columns["indicator"], "value"))
