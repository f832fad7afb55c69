"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the covariance of its rows as eigenvalues and eigenvectors
and adds centred rows to it by rank-one updates.  The spectra of the tasks
are combined in a tree, again by rank-one updates.  A last pass projects all
rows on the directions found and solves the small problem that is left
(Rayleigh-Ritz), which removes the rounding errors that updates gather.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.session import new_run_folder, save_table

from .spectra import Spectrum
from .vectors import matrix, whole_numbers

SCALE = 64
OFFSET = 1_000_000
LIMIT = 1 << 40
#: Spectra combined in one task.
FAN_IN = 16

_STATE = "part long, n long, sums array<long>, mean array<double>, size array<double>, axes array<double>"


@dataclass(frozen=True)
class Whitening:
    """Number of distinct vectors, their exact sums, and the components by falling variance, one per column."""
    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float
    error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; the whole part of the mean is taken off exactly."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def scaled(self) -> np.ndarray:
        """Components over their standard deviations; those without variance are NaN."""
        some = self.variances > 1e-13 * self.total
        return self.components / np.where(some, np.sqrt(np.where(some, self.variances, 1.0)), np.nan)


def _row(part: int, sums: np.ndarray, s: Spectrum) -> tuple:
    return part, s.n, sums, s.mean, s.values, s.vectors.ravel()


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state, sums = None, 0
    for batch in batches:
        if len(batch):
            x = matrix(batch.column(0))
            state = state or Spectrum(x.shape[1])
            state.add_rows(x.astype(float))
            sums = sums + x.sum(0)
    if state:
        row = _row(TaskContext.get().partitionId(), sums, state)
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["part", "n", "sums", "mean", "size", "axes"])


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    whole = Spectrum(len(rows["mean"].iloc[0]))
    for r in rows.itertuples():
        other = Spectrum(len(r.mean))
        other.n, other.mean, other.values, other.vectors = r.n, r.mean, r.size, r.axes.reshape(len(r.mean), -1)
        whole.merge(other)
    return pd.DataFrame([_row(rows["part"].iloc[0] // FAN_IN, np.sum(list(rows["sums"]), 0), whole)],
                        columns=["part", "n", "sums", "mean", "size", "axes"])


def _products(distinct: DataFrame, model: Whitening, basis: np.ndarray) -> np.ndarray:
    """Covariance of all distinct vectors in a basis, summed over the tasks."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                y = model.centred(matrix(batch.column(0))) @ basis
                total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["entries"])
    sums = (distinct.mapInArrow(products, "entries array<double>").select(F.posexplode("entries"))
            .groupBy("pos").agg(F.sum("col").alias("sum")).toPandas().sort_values("pos"))
    return sums["sum"].to_numpy().reshape(basis.shape[1], -1) / model.n


def fit_whitening(distinct: DataFrame, components: int, folder: str) -> Whitening | None:
    """The whitening of a written table of distinct vectors ``x``; None without rows.

    Only single spectra and covariance matrices reach the driver; their size depends
    on the number of dimensions, not on the rows.
    """
    states = save_table(distinct.mapInArrow(_spectra, _STATE), f"{folder}/spectra")
    last = states.agg(F.max("part")).first()[0]
    if last is None:
        return None
    while last > 0:
        states = states.groupBy((F.col("part") / FAN_IN).cast("long")).applyInPandas(_combine, _STATE)
        last //= FAN_IN
    row = states.first()
    sums = np.array(row["sums"])
    size = len(sums)
    basis = np.linalg.qr(np.reshape(row["axes"], (size, size)))[0]
    first = Whitening(row["n"], sums, np.array(row["size"]), basis, 0.0, 0.0)
    variances, turn = np.linalg.eigh(_products(distinct, first, basis))
    order = np.argsort(-variances, kind="stable")
    total = float(variances.sum())
    found = Whitening(first.n, sums, np.maximum(variances[order], 0)[:components], (basis @ turn)[:, order[:components]], total, 0.0)
    scaled = found.scaled()
    scaled = scaled[:, ~np.isnan(scaled[0])]
    error = float(np.abs(_products(distinct, found, scaled) - np.eye(scaled.shape[1])).max()) if scaled.size else 0.0
    return Whitening(found.n, sums, found.variances, found.components, total, error)


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector and component: the whitened coordinate, and how well the whitening fits.

    Vectors become whole numbers floor(64 c) + 1,000,000; ``whole_numbers``
    tells which are left out.  Each distinct vector counts once for the means
    and covariances.  Columns: ``vec_id, component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (squared distance of
    n x from the sum of all, exact; null beyond 64 bits), ``whitened`` (null for a
    component without variance), ``explained`` (its share of all variance) and
    ``identity_error`` (largest deviation of the whitened covariance from the
    identity).  Repeated rows are kept.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "whitening")
    rows = whole_numbers(vectors, SCALE, LIMIT, None, id_col, vector_col)
    rows = rows.select("vec_id", F.transform("x", lambda c: c + OFFSET).alias("x"))
    distinct = save_table(rows.select("x").distinct(), f"{folder}/distinct")
    model = fit_whitening(distinct, components, folder)
    ids = rows.schema["vec_id"].dataType.simpleString()
    shape = f"vec_id {ids}, deviation long, coordinates array<double>"
    if model is None:
        rows, parts = spark.createDataFrame([], shape), (0, [0.0], 0.0)
    else:
        rows = rows.mapInArrow(_coordinates(model), shape)
        parts = (model.n, list(model.variances / model.total if model.total else model.variances), model.error)
    n, explained, error = parts
    return (rows.select("vec_id", "deviation", F.posexplode("coordinates").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*[F.lit(float(e)) for e in explained]), F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))


def _coordinates(model: Whitening):
    scaled = model.scaled()

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1))
            away = x * model.n - model.sums
            # Wraps around beyond 64 bits, but is exact wherever the rounded sum shows that it fits.
            exact, about = (away * away).sum(1), np.square(away.astype(float)).sum(1)
            y = model.centred(x) @ np.nan_to_num(scaled)
            empty = np.broadcast_to(np.isnan(scaled[0]), y.shape).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, y.size + 1, y.shape[1], np.int32)), pa.array(y.ravel(), mask=empty))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(exact, mask=about > 9.2e18), lists],
                                             names=["vec_id", "deviation", "coordinates"])
    return coordinates


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table, whitened to 16 components."""
    return whiten(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
