"""Restartable incremental ingest of landed value records into the observation table.

State lives in a folder.  A batch reads only rows past the last committed
position and writes their per-cell state as a new folder below ``state/``.
Then it writes a commit, a folder of its own below ``commits/``, that names the
position and all state folders up to it.  Only commits that were written to
the end count, so a stop at any point leaves at most unused folders behind and
the next start resumes from the last commit.  Every few batches the states are
merged into one.

The per-cell state is associative: the best (latest fetched, then first
landed) non-null text and a row count.  A row landed late with an older
``fetched_at`` still competes in the current-text rule.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.functions.values import parse_value
from panelfill.session import child_folders, path_exists
from panelfill.sources.observations import value_cells
from panelfill.spec import DEFAULT_SPEC, Spec

#: State folders that a commit names at most; beyond that they are merged.
MOST_STATES = 8

CELL = ["doncode", "kpi_year", "kpi_code"]


def cell_state(rows: DataFrame) -> DataFrame:
    """Per-cell partial state of landed rows: best text candidate and row count."""
    best = F.max(F.when(F.col("value").isNotNull(),
                        F.struct("fetched_at", (-F.col("row_id")).alias("neg_row_id"), "value")))
    return rows.groupBy(*CELL).agg(best.alias("best"), F.count("*").alias("n_rows"))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge partial states of the same cells (max of best, sum of counts)."""
    return states.groupBy(*CELL).agg(F.max("best").alias("best"), F.sum("n_rows").cast("bigint").alias("n_rows"))


def state_to_observations(state: DataFrame, *keep: str) -> DataFrame:
    """The observation table of a state: current text, parsed value, row count, after the columns of ``keep``."""
    return state.select(*keep, F.col("doncode").alias("entity_id"), F.col("kpi_year").cast("int").alias("period"),
                        F.col("kpi_code").alias("indicator"), F.col("best.value").alias("raw"),
                        parse_value(F.col("best.value")).alias("value"), "n_rows")


class IncrementalObservations:
    """The observation table kept up to date batch by batch under a state folder."""

    def __init__(self, spark: SparkSession, folder: str, spec: Spec = DEFAULT_SPEC):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.spec = spec

    def last_commit(self):
        """The newest commit written to the end: version, position and states; None before the first."""
        done = [c for c in child_folders(self.spark, f"{self.folder}/commits") if path_exists(self.spark, f"{c}/_SUCCESS")]
        return self.spark.read.parquet(*done).orderBy(F.col("version").desc()).first() if done else None

    def consume(self, kpi_values: DataFrame, upto: int | None = None) -> int | None:
        """Consume rows landed after the last commit, up to ``upto`` (default: all landed).

        Returns the committed position, unchanged if ``upto`` was passed before.
        """
        last = self.last_commit()
        if last is not None and upto is not None and upto <= last["position"]:
            return last["position"]
        landed = kpi_values if last is None else kpi_values.where(F.col("row_id") > last["position"])
        if upto is None:
            upto = landed.agg(F.max("row_id")).collect()[0][0]
            if upto is None:
                return None if last is None else last["position"]
        batch_rows = landed.where(F.col("row_id") <= upto)
        rows = value_cells(batch_rows, self.spec.reported_endpoint, None, self.spec.years)
        batch = cell_state(rows)
        version = 1 if last is None else last["version"] + 1
        states = [] if last is None else list(last["states"])
        if len(states) >= MOST_STATES:
            batch, states = merge_states(self.spark.read.parquet(*states).unionByName(batch)), []
        name = f"{version}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{self.folder}/state/{name}")
        commit = self.spark.createDataFrame(
            [(version, int(upto), [*states, f"{self.folder}/state/{name}"], _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
            "version int, position bigint, states array<string>, committed_at timestamp_ntz")
        commit.coalesce(1).write.parquet(f"{self.folder}/commits/{name}")
        return int(upto)

    def observations(self) -> DataFrame:
        last = self.last_commit()
        if last is None:
            raise ValueError("nothing consumed yet")
        return state_to_observations(merge_states(self.spark.read.parquet(*last["states"])))
