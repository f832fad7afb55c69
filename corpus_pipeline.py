"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage as Parquet in the folder that ``spark.checkpoint.dir`` names and
reads it again, so a lost executor repeats one stage at most.

Null and empty texts have no words, so the quality rules drop them.  Repeated
rows are judged alike; near-duplicate removal keeps those of the smallest id.
An empty table passes through all stages.  Further columns ride along to the
last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.llm.columns import free_names
from panelfill.llm.decontamination import drop_contaminated
from panelfill.llm.near_duplicates import drop_near_duplicates
from panelfill.llm.packing import packed_documents
from panelfill.llm.quality import keep_good
from panelfill.llm.repeated_passages import remove_repeated_passages
from panelfill.session import new_run_folder, save_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are very short, repeat themselves or compress unlike prose."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of lines that occur earlier in the corpus; a document with nothing left goes."""
    removed, = free_names(docs, "removed")
    cleaned = remove_repeated_passages(docs, removed=removed)
    left = cleaned.where(F.col(removed).isNull() | (F.col("text") != ""))
    return left.withColumn("n_chars", F.when(F.col(removed).isNull(), F.col("n_chars")).otherwise(
        F.char_length("text").cast(docs.schema["n_chars"].dataType))).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, sf_dir), f"{folder}/stage{number}")
    return docs
