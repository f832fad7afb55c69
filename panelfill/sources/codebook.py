"""Indicator classes from the codebook note and the fixed lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.spec import DEFAULT_SPEC, Spec


def classify_indicators(codebook: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One row per classified indicator: ``indicator, class, note, in_codebook``.

    A code in a fixed list takes that list's class whatever its note, and is
    listed even when the codebook lacks it.  Otherwise a note equal to the
    reach note (exactly: case and blanks count) gives 'reach', and the
    metadata note gives 'metadata' except for key fields.  Other codes
    (disaggregated, contact, no note) are not output.
    """
    spark = codebook.sparkSession
    fixed = [(c, "governance") for c in spec.governance] + [(c, "finance") for c in spec.finance] + \
            [(c, "reach") for c in spec.reach_extra]
    listed = spark.createDataFrame(fixed, "indicator string, listed_class string")
    cb = codebook.select(F.col("kpi_code").alias("indicator"), F.col("kpi_note").alias("note"),
                         F.lit(True).alias("in_codebook"))
    note = F.col("note")
    by_note = (F.when(note == spec.reach_note, F.lit("reach"))
               .when((note == spec.metadata_note) & ~F.col("indicator").isin(*spec.metadata_excluded),
                     F.lit("metadata")))
    return (cb.join(listed, "indicator", "full")
            .select("indicator",
                    F.coalesce(F.col("listed_class"), by_note).alias("class"),
                    "note",
                    F.coalesce(F.col("in_codebook"), F.lit(False)).alias("in_codebook"))
            .where(F.col("class").isNotNull()))


def indicator_counts(classified: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Number of indicators per class; a class without indicators counts 0."""
    spark = classified.sparkSession
    classes = spark.createDataFrame([(c,) for c in spec.classes], "class string")
    counts = classified.groupBy("class").agg(F.count("*").alias("n"))
    return (classes.join(counts, "class", "left")
            .select("class", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_indicators")))


@dataclass(frozen=True)
class IndicatorClasses:
    """The classified indicator codes and their types, held on the driver.

    The codebook is a fixed catalog of a few dozen rows, so its classes are
    small by construction; keeping them as Python lists lets filters on
    ``kpi_code`` reach the Parquet scan and fixes the panel's columns.
    """

    reach: tuple[str, ...]
    governance: tuple[str, ...]
    finance: tuple[str, ...]
    metadata: tuple[str, ...]
    types: dict

    @property
    def imputable(self) -> list[str]:
        return [*self.reach, *self.governance, *self.finance]

    @property
    def loaded(self) -> list[str]:
        return [*self.imputable, *self.metadata]

    def pairs(self, classes=("reach", "governance", "finance")) -> list[tuple[str, str]]:
        return [(c, name) for name in classes for c in getattr(self, name)]

    def kind(self, code: str) -> str:
        """'flag', 'date', 'text' or 'number' from the codebook type."""
        return self.types.get(code) or "number"


def indicator_classes(codebook: DataFrame, spec: Spec = DEFAULT_SPEC) -> IndicatorClasses:
    """Collect the classification (bounded by the codebook's size) to the driver."""
    rows = (classify_indicators(codebook, spec)
            .join(codebook.select(F.col("kpi_code").alias("indicator"), F.col("kpi_type").alias("type")),
                  "indicator", "left")
            .collect())
    by_class: dict[str, list[str]] = {c: [] for c in spec.classes}
    types = {}
    for r in rows:
        by_class[r["class"]].append(r["indicator"])
        types[r["indicator"]] = r["type"]
    def ordered(name: str) -> tuple[str, ...]:
        # Listed codes keep the survey's order after the note-selected ones;
        # metadata puts the submission flags first, other flags, then dates.
        codes = by_class[name]
        fixed = {"reach": spec.reach_extra, "governance": spec.governance, "finance": spec.finance}.get(name, ())
        if name == "metadata":
            lead = [c for c in (spec.submitted_flag, spec.section_flag) if c in codes]
            rest = sorted(set(codes) - set(lead), key=lambda c: (types.get(c) != "flag", c))
            return tuple(lead + rest)
        first = [c for c in spec.reach_first if c in codes] if name == "reach" else []
        return tuple(first + sorted(set(codes) - {*fixed, *first}) + [c for c in fixed if c in codes])

    return IndicatorClasses(*(ordered(c) for c in spec.classes), types=types)
