"""Benchmark decontamination: find benchmark word windows inside training documents.

The benchmark's windows of ten words are hashed and broadcast, and every
window of every document is looked up by hash.  A hit counts only when the
words themselves are equal.  A benchmark with more windows than ``BLOCK`` is
looked up block by block, so what is broadcast has a fixed bound.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 10
#: Most benchmark windows broadcast at once (about 100 bytes each).
BLOCK = 1_000_000
#: Slots of the first test by hash, one byte each.
SLOTS = 1 << 15

#: Everything but letters, digits and non-ASCII characters separates words (after lower-casing).
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalized_words(text: str) -> Column:
    """The words of a text column, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, _BETWEEN), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(size, gram, items): each distinct window with its words and the items it occurs in.

    An item with fewer words than ``width`` is one window of all its words.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), normalized_words(text_col).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(width))
    grams = items.select("item", size.alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.slice("words", at, size))).alias("gram"))
    return grams.groupBy("size", "gram").agg(F.collect_set("item").alias("items"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, mark, hits, items) for each document that holds a benchmark window.

    ``hits`` are the positions of its words inside any window, ``items`` the
    items found, and ``mark`` a hash of the text that tells apart rows with
    one id.
    """
    grams = benchmark_windows(benchmark, width)
    sizes = [(r["size"], r["count"]) for r in grams.groupBy("size").count().orderBy("size").collect()]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("mark"), normalized_words(text_col).alias("words"))
    found = None
    for size, count in sizes:
        hashed = texts.where(F.size("words") >= size).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        own = grams.where(F.col("size") == size).select("gram", "items", F.xxhash64(*[F.xxhash64(F.get("gram", F.lit(k))) for k in range(size)]).alias("window"))
        blocks = -(-count // BLOCK)
        for block in range(blocks):
            part = own.where(F.pmod("window", F.lit(blocks)) == block) if blocks > 1 else own
            slot = lambda window: F.pmod(window, F.lit(SLOTS)).cast("int")
            used = {r[0] for r in part.select(slot(F.col("window"))).distinct().collect()}
            table = F.lit(bytearray(i in used for i in range(SLOTS)))
            # Most windows fall in a slot that no benchmark window uses; only the others are looked up.
            windows = F.filter(F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda at: F.struct(
                at.alias("at"), F.xxhash64(*[F.get("hashes", at + k) for k in range(size)]).alias("window"))),
                lambda w: F.substring(table, slot(w["window"]) + 1, F.lit(1)) == F.lit(bytearray(b"\1")))
            hits = (hashed.select("doc_id", "mark", "words", F.inline(windows)).join(F.broadcast(part), "window")
                    .where(F.slice("words", F.col("at") + 1, size) == F.col("gram"))
                    .select("doc_id", "mark", F.sequence("at", F.col("at") + size - 1).alias("hits"), "items"))
            found = hits if found is None else found.union(hits)
    if found is None:
        found = texts.where("false").select("doc_id", "mark", F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    merged = lambda c: F.array_distinct(F.flatten(F.collect_set(c))).alias(c)
    return found.groupBy("doc_id", "mark").agg(merged("hits"), merged("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    Null and empty texts have no words and are never contaminated.  Rows that
    repeat an id are judged by their own texts.  Items with a null id mark
    words but are not listed.
    """
    found = contaminated_documents(docs, benchmark, width, id_col, text_col)
    base = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("mark"),
                       F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    hit = found.withColumnsRenamed({"doc_id": "hit_id", "mark": "hit_mark"})
    n_hit, items = F.coalesce(F.size("hits"), F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return base.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("mark") == F.col("hit_mark")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, columns unchanged; all of them if the benchmark is empty."""
    hit = contaminated_documents(docs, benchmark, width, id_col, text_col).select(F.col("doc_id").alias("hit_id"), F.col("mark").alias("hit_mark"))
    return docs.join(hit, docs[id_col].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs[text_col]) == hit["hit_mark"]), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the ``documents`` table by the ``benchmark`` table."""
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return contamination_report(read("documents"), read("benchmark"))
