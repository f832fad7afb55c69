"""Mixing sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, at most ``most`` times
what it holds.  Inside a source each document is expected the same number of
times, so the expected copies add up along the source like a ruler.  One
random offset is added, and a document is taken once for each whole number
that its stretch of the ruler crosses.  Documents lie on the ruler by size:
neighbours stand for each other, and the words taken differ from the target
by no more than about the largest document.
"""

from __future__ import annotations

import os
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.operators.positions import with_positions
from panelfill.session import new_run_folder, save_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float, folder: str) -> DataFrame:
    """``source, source_size, target``: the words that each source should give.

    ``sizes`` has one row per source.  Sources in code point order, null last,
    take the ``weights`` in turn.  All words are shared out by weight; a
    source stops at ``most`` times its size, and what it leaves is shared among
    the others until none is above.  Each pass settles at least one source,
    and only two sums leave the cluster.
    """
    ranked = with_positions(sizes, [F.col("source").asc_nulls_last()], f"{folder}/ranked", "rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", turn.alias("weight"))
    limit, unit, full = F.col("source_size") * most, 0.0, -1
    while True:
        # Sources that the words per unit of weight fill up now; their number only grows.
        above = F.col("weight") * unit >= limit
        row = ranked.agg(F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if row[3] == full or not row[2]:
            break
        full, unit = row[3], (row[0] - (row[1] or 0.0)) / row[2]
    return ranked.select("source", "source_size", F.least(F.col("weight") * unit, limit).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row: doc_id, source, size, source_size, target and copies, the times that the mix takes the document.

    The size is the number of words.  Documents without words, or null, have
    size 0; sources without words have target 0 and are not taken.  The same
    rows and seed give the same mix, however the rows are stored.  Repeated
    rows are documents of their own.  An empty table gives no rows.
    """
    folder = new_run_folder(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
    # Sorting by ranges reads its rows twice; written sizes spare a second count of words.
    rows = save_table(rows, f"{folder}/sizes")
    placed = with_positions(rows, [F.col("source").asc_nulls_last(), "size", F.xxhash64("doc_id"), "doc_id"], f"{folder}/placed")
    sources = save_table(placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("start")), f"{folder}/sources")
    targets = source_targets(sources.select("source", "source_size"), weights, most, folder)
    known = sources.select(F.col("source").alias("_name"), "start").join(targets, F.col("_name").eqNullSafe(F.col("source"))).drop("source")

    each = F.coalesce(F.try_divide("target", F.col("source_size")), F.lit(0.0))
    # A short binary fraction, so that adding it to a whole number is exact.
    offset = F.lit((random.Random(seed).randrange(1 << 10) + 0.5) / (1 << 10))

    def crossed(place: Column) -> Column:
        return F.floor(place * each + offset)
    at = F.col("position") - F.col("start")
    copies = F.least(crossed(at + 1) - crossed(at), F.ceil(each))
    return (placed.join(known, placed["source"].eqNullSafe(known["_name"]))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged.  Ids must be unique and not null."""
    taken = (mix_sources(docs, weights, most, seed, id_col, text_col, source_col).where("copies > 0")
             .select(F.col("doc_id").alias("_mix_id"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_mix_copy")))
    return docs.join(taken, docs[id_col] == taken["_mix_id"]).drop("_mix_id", "_mix_copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents`` with source weights 1, 2, 3 in turn, and the words that it takes of each."""
    mix = mix_sources(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
