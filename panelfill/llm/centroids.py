"""Clustering around centroids, each vector's nearest one found through a vantage-point tree.

Every node of the tree is a centroid.  The rest of its part is split at the
middle distance from it, and each half knows the range of those distances.
A search opens the most promising part first and leaves out the parts whose
range shows that nothing in them is as near as the best centroid so far;
parts that might be just as near are opened, so that ties are settled by
number.  The distances that decide are exact whole numbers.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.session import new_run_folder, save_table

from .vectors import matrix, whole_numbers

SCALE = 1024
#: Entries below this size keep squared distances of up to 64 dimensions within 64 bits.
LIMIT = 1 << 27
#: Cells of the table of open parts of one slice of vectors.
SLICE_CELLS = 1 << 20


@dataclass(frozen=True)
class VantageTree:
    """Centroids by node; ``child`` has the node of each half or -1, ``reach`` the range of its distances."""
    centroids: np.ndarray
    number: np.ndarray
    child: np.ndarray
    reach: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows."""
    away = a - b
    return np.einsum("ij,ij->i", away, away)


def vantage_tree(centroids: np.ndarray) -> VantageTree:
    """Builds the tree from the root down; the vantage point of a part is its smallest number."""
    number, child, reach = [], [], []
    parts = [(np.arange(len(centroids)), -1, 0)]
    while parts:
        members, parent, side = parts.pop()
        node = len(number)
        number.append(members[0])
        child.append([-1, -1])
        reach.append([[0.0, 0.0], [0.0, 0.0]])
        if parent >= 0:
            child[parent][side] = node
        away = np.sqrt(squared(centroids[members[1:]], centroids[members[0]]).astype(float))
        order = np.argsort(away, kind="stable")
        for half, inside in enumerate(np.array_split(order, 2)):
            if len(inside):
                reach[node][half] = [away[inside].min(), away[inside].max()]
                parts.append((np.sort(members[1:][inside]), node, half))
    return VantageTree(centroids[number], np.array(number), np.array(child), np.array(reach))


def nearest(tree: VantageTree, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (the smaller one of equally near) and the squared distance.

    All rows search at the same time, each in its own order.
    """
    rows = max(1, SLICE_CELLS // len(tree.number))
    if len(x) > rows:
        found = [nearest(tree, x[i:i + rows]) for i in range(0, len(x), rows)]
        return np.concatenate([n for n, _ in found]), np.concatenate([d for _, d in found])
    best = np.full(len(x), np.iinfo(np.int64).max)
    who = np.full(len(x), len(tree.number))
    # Least distance that each open part can have; parts not open are infinitely far.
    least = np.full((len(x), len(tree.number)), np.inf)
    least[:, 0] = 0
    row = np.arange(len(x))
    while len(row):
        node = least[row].argmin(1)
        bound = least[row, node]
        # A little slack keeps rounded roots from closing a part that ties.
        open_ = bound <= np.sqrt(best[row].astype(float)) * (1 + 1e-12) + 1e-6
        open_ &= bound < np.inf
        row, node, bound = row[open_], node[open_], bound[open_]
        if not len(row):
            break
        away = squared(x[row], tree.centroids[node])
        better = (away < best[row]) | ((away == best[row]) & (tree.number[node] < who[row]))
        best[row[better]], who[row[better]] = away[better], tree.number[node[better]]
        least[row, node] = np.inf
        root = np.sqrt(away.astype(float))
        for half in (0, 1):
            some = tree.child[node, half] >= 0
            low, high = tree.reach[node[some], half].T
            far = np.maximum(np.maximum(low - root[some], root[some] - high), bound[some])
            least[row[some], tree.child[node[some], half]] = np.maximum(far, 0)
    return who, best


def _sums(tree):
    """Per task and cluster: the number of its vectors and their sum."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = tree.value.centroids.shape
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            if len(batch):
                x = matrix(batch.column(0)).astype(np.int64)
                who = nearest(tree.value, x)[0]
                for c in range(k):
                    mine = x[who == c]
                    total[c, 0] += len(mine)
                    total[c, 1:] += mine.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(list(total))], names=["cluster", "sums"])
    return sums


def _assigned(tree):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                who, away = nearest(tree.value, matrix(batch.column(1)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(who.astype(np.int32)), pa.array(away)],
                                                 names=["vec_id", "cluster", "distance"])
    return assigned


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 after ``seed:``, in the order of their hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["x"] for r in rows.orderBy(order.asc_nulls_last(), "x").limit(k).collect()], np.int64)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int | None = None, id_col: str = "vec_id",
            vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Per vector ``vec_id, cluster, distance`` (squared), and the final centroids, one per row.

    Entries become whole numbers floor(1024 c); ``whole_numbers`` tells which
    vectors are left out.  Every round deals the vectors to the nearest centroid
    and moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays.  Once no centroid moves, further rounds would change
    nothing and are left out.  With fewer vectors than ``k`` each starts
    a cluster.  Repeated rows count each time; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "centroids")
    numbers = whole_numbers(vectors, SCALE, LIMIT, size, id_col, vector_col)
    rows = save_table(numbers.select("vec_id", F.col("x").cast("array<int>").alias("x")), f"{folder}/vectors")
    shape = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    centroids = first_centroids(rows, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], shape), centroids
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(vantage_tree(centroids))
        parts = rows.select("x").mapInArrow(_sums(tree), "cluster long, sums array<long>")
        # One number per centroid and dimension reaches the driver.
        found = (parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("sum"))
                 .toPandas().pivot(index="cluster", columns="pos", values="sum").to_numpy())
        tree.unpersist()
        count = found[:, :1]
        moved = np.where(count > 0, found[:, 1:] // np.maximum(count, 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    last = spark.sparkContext.broadcast(vantage_tree(centroids))
    return save_table(rows.mapInArrow(_assigned(last), shape), f"{folder}/assigned"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` with 64 entries: each vector's cluster, distance, and the spread of the clusters (null beyond 64 bits)."""
    found, centroids = cluster(spark.read.parquet(os.path.join(folder, "embeddings.parquet")), size=64)
    names = [(n, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(centroids.tolist())]
    spread = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    named = spread.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    whole = spread.agg(F.try_sum("cluster_inertia").alias("inertia"))
    return (found.join(F.broadcast(named), "cluster").crossJoin(F.broadcast(whole))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
