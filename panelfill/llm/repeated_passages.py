"""Passages of lines that occur earlier in the corpus, found by winnowing over line hashes.

A gram is the shortest run of whole lines from a given line on that holds
``GRAM`` words.  Of the grams inside every stretch of ``GUARANTEE`` words only
the one with the least hash is a fingerprint, so any repeated run of at least
``GUARANTEE`` words shares a fingerprint, and no run of fewer than ``GRAM``
words does.  Each fingerprint is matched with its first occurrence in the
corpus, the match is extended over equal lines on both sides, and the later
run is removed.  That first occurrence may go on differently from a later one,
so fingerprints near the start or end of a document are also matched with the
first document that starts or ends in the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from .columns import free_names

GRAM = 40
GUARANTEE = 50

#: A line with the blank lines after it.
_BREAK = r"\n(?=[ \t\r\f\x0B]*[^\s])"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), _BREAK)


def _equal_lines(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(first == 0, F.size(a)).otherwise(first - 1).cast("int")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, mark, removed): the runs of lines to remove from each document, as (first, last) in order.

    Documents come in the order of their ids.  ``mark`` is a hash of the text
    that tells apart rows with one id; exactly repeated rows count as one.
    """
    words = lambda x: F.greatest(F.regexp_count(x, F.lit(r"[^\s]+")), F.lit(1))
    lines = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("mark"),
                         F.transform(_lines(text_col), lambda x: F.struct(F.xxhash64(F.btrim(x, F.lit(" \t\r\n\f\x0B"))).alias("hash"), words(x).alias("words"))).alias("lines"))
             .groupBy("doc_id", "mark").agg(F.first("lines").alias("lines"))
             .select("doc_id", "mark", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("at", "line"))
             .select("doc_id", "mark", "n_lines", "at", "line.hash", "line.words"))
    doc = Window.partitionBy("doc_id", "mark")
    placed = lines.withColumn("before", F.sum("words").over(doc.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
    # After a fingerprint come at most one long line and fewer than GUARANTEE words up to the next one or the end of a run.
    # Where lines count as GRAM words at most, all of them lie within GRAM + GUARANTEE.
    short = F.least("words", F.lit(GRAM))
    placed = placed.withColumn("reach", F.sum(short).over(doc.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)) - short)
    placed = placed.withColumn("ahead", F.collect_list("hash").over(doc.orderBy("reach").rangeBetween(0, GRAM + GUARANTEE)))
    by_word = doc.orderBy("before")
    near = by_word.rangeBetween(0, GRAM - 1)
    grams = placed.select(
        "doc_id", "mark", "n_lines", "at", "before", "ahead", F.count("*").over(near).cast("int").alias("size"), F.sum("words").over(near).alias("held"),
        F.sum("words").over(by_word.rangeBetween(0, GUARANTEE - 1)).alias("ahead_words"),
        F.reverse(F.collect_list("hash").over(by_word.rangeBetween(-GUARANTEE, -1))).alias("behind"))
    grams = grams.withColumn("gram", F.when(F.col("held") >= GRAM, F.xxhash64(F.slice("ahead", F.lit(1), F.col("size")))))
    least = F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "at"))).over(by_word.rangeBetween(0, GUARANTEE - GRAM))
    chosen = grams.withColumn("least", F.when(F.col("ahead_words") >= GUARANTEE, least["at"]))
    picked = F.array_contains(F.collect_set("least").over(by_word.rangeBetween(GRAM - GUARANTEE, 0)), F.col("at"))
    starts = F.when(F.size("behind") == F.col("at"), F.xxhash64(F.lit("start"), "gram", "behind"))
    ends = F.when(F.col("at") + F.size("ahead") == F.col("n_lines"), F.xxhash64(F.lit("end"), "ahead"))
    prints = chosen.withColumn("picked", picked).where("picked").select(F.explode(F.array_compact(F.array("gram", starts, ends))).alias("gram"), "doc_id", "mark", "at", "size", "ahead", "behind")

    firsts = prints.groupBy("gram").agg(F.min(F.struct("doc_id", "mark", "at", "size", "ahead", "behind")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = prints.join(firsts, "gram").where(~F.struct("doc_id", "mark", "at").eqNullSafe(F.struct("first.doc_id", "first.mark", "first.at")))
    rest = lambda a: F.slice(a, F.col("size") + 1, F.greatest(F.size(a) - F.col("size"), F.lit(0)))
    same_doc = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("mark") == F.col("first.mark"))
    runs = again.select(
        "doc_id", "mark",
        F.when(same_doc, F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at") - _equal_lines(F.col("behind"), F.col("first.behind"))).alias("start"),
        (F.col("at") + F.col("size") - 1 + _equal_lines(rest(F.col("ahead")), rest(F.col("first.ahead")))).alias("end")).where("start <= end").distinct()
    by_start = doc.orderBy("start", "end")
    joined = runs.withColumn("opens", F.coalesce(F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) < F.col("start") - 1, F.lit(True)))
    islands = joined.withColumn("island", F.sum(F.col("opens").cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("doc_id", "mark", "island").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    return merged.groupBy("doc_id", "mark").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed: str = "removed") -> DataFrame:
    """All rows and columns, the text without repeated runs, and ``removed`` with their lines (null where nothing was removed).

    The first occurrence of a passage stays, in the document with the smallest
    id.  A null or empty text stays as it is.  A document that repeats earlier
    ones from end to end is left with an empty text.  A column named like
    ``removed`` is replaced.  An empty table gives no rows.
    """
    docs = docs.drop(removed)
    own_id, own_mark = free_names(docs, "run_id", "run_mark")
    runs = repeated_runs(docs, id_col, text_col).toDF(own_id, own_mark, removed)
    joined = docs.join(runs, docs[id_col].eqNullSafe(runs[own_id]) & (F.xxhash64(docs[text_col]) == runs[own_mark]), "left").drop(own_id, own_mark)
    lines = _lines(text_col)
    gaps = F.transform(F.sequence(F.lit(0), F.size(removed)), lambda k: F.struct(
        F.when(k == 0, 0).otherwise(F.get(removed, k - 1)["last"] + 1).alias("a"), F.coalesce(F.get(removed, k)["first"], F.size(lines)).alias("b")))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["a"] + 1, F.greatest(g["b"] - g["a"], F.lit(0)))))
    return joined.withColumn(text_col, F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without passages that repeat earlier ones."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    cleaned = remove_repeated_passages(docs)
    count = F.aggregate("removed", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return cleaned.select("doc_id", F.coalesce(count, F.lit(0)).cast("long").alias("n_removed_lines"), "removed", "text")
