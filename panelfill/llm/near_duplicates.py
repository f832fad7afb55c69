"""Near-duplicate documents by MinHash with tensored tables, every link confirmed on the full shingle sets.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least the threshold.  Half keys of ``HALF`` minhashes come in
two collections, and every pair of a left and a right half key is one table:
2 * 18 * 4 minhashes serve 324 tables, where separate tables would need 2,592.
A pair of similarity 0.8 shares no table with a probability of 2 in 10,000.
Only half keys that occur twice are combined.

Copies of one set are a single class throughout, so thousands of copies cost
one signature.  In each table's bucket the most connected class is compared
with the others.  Buckets that this leaves in several groups are split by
further half keys, which more similar classes are more likely to share, until
each part is small.  There all classes of different groups are compared.  This
brings nearly all links of large groups together at a cost that grows with the
classes.  Then every pair that shares a table and is in two groups still is
compared too, so no bucket is too large for a link.

Full sets are only compared where short folds of them allow a link.  A fold has
one bit per bin of shingles, set where the bin holds an odd number.  Two folds
differ in at most as many bits as their sets differ in shingles, so a pair
whose folds differ in more bits than a link allows is none, without exception.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.session import new_run_folder, save_table

from . import words as W
from .graph import connected_components

HALF = 4
COLLECTIONS = 18
#: Parts of a bucket with more classes than this are split further.
SMALL_PART = 32
#: The pairs of one half key are dealt over this many tasks.
SHARES = 8
#: Numbers of 64 bits in a fold.
FOLD = 16

_rng = np.random.default_rng(20)
_SEEDS = _rng.integers(1, 1 << 63, 2 * HALF * COLLECTIONS, np.uint64) | np.uint64(1)

_SIGNED = "doc_id long, n_shingles long, d1 long, d2 long, halves array<long>, fold array<long>"


def _distinct(runs: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The sorted set and two independent 64-bit digests of it."""
    own = np.unique(runs)
    return own, int(W.mix(own).sum(dtype=np.uint64).view(np.int64)), int((own * own + (own >> np.uint64(7))).sum(dtype=np.uint64).view(np.int64))


def _fold(own: np.ndarray) -> np.ndarray:
    """Whether each of 64 * FOLD bins holds an odd number of the set's members, as bits."""
    bins = (own >> np.uint64(32)) % np.uint64(64 * FOLD)
    return np.packbits((np.bincount(bins.astype(np.int64), minlength=64 * FOLD) & 1).astype(np.uint8)).view(np.int64)


def _lists(table: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, table.shape[1], np.int32)), pa.array(table.ravel()))


def _may_link(fold: Column, other: Column, n: Column, m: Column, percent: int) -> Column:
    """False only for sets of ``n`` and ``m`` members that cannot be linked, by their sizes or folds."""
    differ = reduce(Column.__add__, [F.bit_count(fold[i].bitwiseXOR(other[i])) for i in range(FOLD)])
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (differ * (100 + percent) <= (n + m) * (100 - percent))


def _shingles(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, data, bounds in W.slices(texts):
        starts, ends, before = W.word_bounds(data, bounds)
        runs, at = W.windows(W.hash_words(data, starts, ends), before, width)
        yield first, runs, at


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ones, twos = (np.zeros(len(batch), np.int64) for _ in range(3))
            halves = np.zeros((len(batch), 2 * COLLECTIONS), np.uint64)
            folds = np.zeros((len(batch), FOLD), np.int64)
            for first, runs, at in _shingles(batch.column(1), width):
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                least = np.stack([np.minimum.reduceat(runs * s, at[full]) for s in _SEEDS], 1)
                key = np.full((len(full), 2 * COLLECTIONS), 7, np.uint64)
                for k in range(HALF):
                    key = W.mix(key ^ least[:, k::HALF])
                halves[first + full] = key
                for i in full:
                    own, ones[first + i], twos[first + i] = _distinct(runs[at[i]:at[i + 1]])
                    sizes[first + i], folds[first + i] = len(own), _fold(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(ones), pa.array(twos), _lists(halves.view(np.int64)), _lists(folds)],
                                             names=["doc_id", "n_shingles", "d1", "d2", "halves", "fold"])
    return sign


def _sets(width: int):
    """The set of every text whose digest is the wanted one."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2).to_numpy()
            for first, runs, at in _shingles(batch.column(1), width):
                rows, sets = [], []
                for i in range(len(at) - 1):
                    own, digest, _ = _distinct(runs[at[i]:at[i + 1]])
                    if digest == wanted[first + i]:
                        rows.append(first + i)
                        sets.append(own.tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sets, pa.binary())],
                                                 names=["node", "members"])
    return build


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = 0
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    both = np.concatenate([a, b])
                    both.sort(kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                near.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))
    return compare


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text", complete: bool = False) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest id reachable over links) and kept (it is that id).

    ``width`` is the number of words in a shingle; a shorter text is one
    shingle.  Words are cut at ASCII white space and A-Z is lower-cased.
    A text without words, or null, is linked with nothing.  A row without an
    id stands alone and is kept.  Ids are taken to be unique; exactly repeated
    rows get the same result.  ``complete`` leaves out the splitting of large
    buckets and compares their pairs at once: the same groups, but more work.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = save_table(texts.mapInArrow(_sign(width), _SIGNED), f"{folder}/signed")

    classes = save_table(signed.where("doc_id is not null and n_shingles > 0").groupBy("d1", "d2")
                         .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("halves").alias("halves"), F.first("fold").alias("fold")),
                         f"{folder}/classes")
    halves = classes.select("node", "d1", "n", F.posexplode("halves").alias("at", "half"))
    twice = halves.groupBy("at", "half").agg(F.count("*").alias("uses")).where("uses > 1").drop("uses")
    key = F.struct("at", "half")
    sides = halves.join(twice, ["at", "half"]).groupBy("node", "d1", "n").agg(
        F.collect_list(F.when(F.col("at") < COLLECTIONS, key)).alias("left"), F.collect_list(F.when(F.col("at") >= COLLECTIONS, key)).alias("right"))
    tables = sides.select("node", "d1", "n", F.explode(F.flatten(F.transform("left", lambda a: F.transform(
        "right", lambda b: F.xxhash64(a, b))))).alias("key"))
    shared = tables.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = save_table(tables.join(shared, "key"), f"{folder}/buckets")

    candidates = buckets.select(F.col("node").alias("doc_id"), "d1").distinct()
    sets = save_table(texts.join(candidates, "doc_id").select("doc_id", "text", "d1")
                      .mapInArrow(_sets(width), "node long, members binary").dropDuplicates(["node"]), f"{folder}/sets")

    folds = classes.select("node", "n", "fold")

    def confirmed(pairs: DataFrame) -> DataFrame:
        full = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y"))
        return full.mapInArrow(_compare(percent), "a long, b long")

    # The class that shares the most buckets meets every other class of its bucket.
    weight = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = (buckets.join(weight, "node").groupBy("key")
            .agg(F.max(F.struct("weight", F.xxhash64("node").alias("h"), "node")).alias("top")).select("key", F.col("top.node").alias("hub")))
    tried = (buckets.join(hubs, "key").where("node != hub")
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
             .join(folds.toDF("a", "n", "fold"), "a").join(folds.toDF("b", "m", "other"), "b")
             .where(_may_link(F.col("fold"), F.col("other"), F.col("n"), F.col("m"), percent)).select("a", "b"))
    links = save_table(confirmed(save_table(tried, f"{folder}/tried")), f"{folder}/links")
    groups = save_table(connected_components(links, f"{folder}/groups"), f"{folder}/labels")

    # Buckets that still hold several groups are split by one more half key at a time, until their parts are small.
    labelled = buckets.where("size > 2").join(groups, "node", "left")
    rest = labelled.select("key", F.pmod("key", F.lit(2 * COLLECTIONS)).alias("turn"), "node", "n", F.coalesce("component", "node").alias("component"))
    parts = []
    for step in range(1, 2 * COLLECTIONS + 1):
        sizes = rest.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
        rest = save_table(rest.join(sizes.where("low != high").select("key", "members"), "key"), f"{folder}/parts{step}")
        large = F.lit(False) if complete else F.col("members") > SMALL_PART
        parts.append(rest.where(~large).drop("members"))
        rest = rest.where(large).drop("members")
        if rest.isEmpty():
            break
        half = F.element_at("halves", (F.pmod(F.col("turn") + step, F.lit(2 * COLLECTIONS)) + 1).cast("int"))
        rest = (rest.join(classes.select("node", "halves"), "node")
                .select(F.xxhash64("key", half).alias("key"), "turn", "node", "n", "component"))
    else:  # equal in every half key
        parts.append(rest)
    apart = reduce(DataFrame.union, parts).select("key", "node", "component").join(folds, "node").select("key", "node", "component", "n", "fold")
    crossing = (F.col("component") != F.col("other")) & _may_link(F.col("fold"), F.col("fold_b"), F.col("n"), F.col("m"), percent)
    pairs = apart.join(apart.toDF("key", "b", "other", "m", "fold_b"), "key").where((F.col("node") < F.col("b")) & crossing)
    fresh = save_table(pairs.select(F.col("node").alias("a"), "b").distinct(), f"{folder}/tried_apart")
    found = save_table(confirmed(fresh), f"{folder}/links_apart")
    if not found.isEmpty():
        links = links.union(found)
        groups = save_table(connected_components(links, f"{folder}/groups_apart"), f"{folder}/labels_apart")

    # The rest: pairs of one table that are in two groups still.  They share a left half key, and one of them at least is
    # outside of the half key's largest group.
    labelled = buckets.select("key", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = labelled.join(mixed.select("key"), "key", "left_semi").select("node", "component").distinct()
    sides = save_table(open_.join(classes, "node").select("node", "component", "n", "fold", F.slice("halves", 1, COLLECTIONS).alias("lefts")), f"{folder}/open")
    ones = sides.select("node", "component", "n", "fold", F.posexplode("lefts").alias("at", "half"))
    largest = (ones.groupBy("at", "half", "component").agg(F.count("*").alias("members"))
               .groupBy("at", "half").agg(F.max(F.struct("members", "component")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("at", "half", F.col("top.component").alias("top")))
    ones = ones.join(largest, ["at", "half"])
    outside = ones.where("component != top").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    twos = ones.select("at", "half", F.pmod(F.xxhash64("node"), F.lit(SHARES)).cast("int").alias("share"), F.col("node").alias("b"),
                       F.col("component").alias("other"), F.col("n").alias("m"), F.col("fold").alias("fold_b"))
    left = outside.join(twos, ["at", "half", "share"]).where(((F.col("other") == F.col("top")) | (F.col("node") < F.col("b"))) & crossing)
    left = save_table(left.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct(), f"{folder}/tried_rest")
    rest_links = save_table(confirmed(left), f"{folder}/links_rest")
    if not rest_links.isEmpty():
        groups = save_table(connected_components(links.union(rest_links), f"{folder}/groups_all"), f"{folder}/labels_all")

    named = classes.select("d1", "d2", "node").join(groups, "node", "left").select(
        "d1", "d2", F.coalesce("component", "node").alias("component"))
    return (signed.join(named, ["d1", "d2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents that name their group, and all that have none; columns unchanged."""
    groups = near_duplicate_groups(docs, width, percent, id_col, text_col)
    gone = groups.where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(folder, "documents.parquet")), width=4)
