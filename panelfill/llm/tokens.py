"""Token counts of whole documents, huge ones in overlapping chunks.

A huge document is cut into chunks that overlap, and each chunk is encoded on
its own, in whatever task it lands in.  Two neighbours are spliced at a
boundary that both of them have in the overlap and that no text outside of it
can move: a place where white space follows a visible character.  Byte-level
and word-level tokenizers always split there, so the counts on either side
add up to those of the whole text.  An overlap without such a place is widened
until it has one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a chunk; longer texts are cut.
CHUNK = 32768
OVERLAP = 256
#: Encoded pieces that a Python worker remembers; beyond that it starts afresh.
#: A dictionary's table is two thirds full at 699,050 entries and would then grow fourfold.
REMEMBERED = 650_000

#: Text up to the next place where ASCII white space follows a visible character.
_PIECE = re.compile(r"\s*\S+(?:[^\S \t-\r]\s*\S*)*|\s+")
#: Where the tokenizer drops white space, each word is a piece, without the white space before it.
_WORD = re.compile(r"[^ \t-\r]+")
_CUT = re.compile(r"(?<=\S)(?=[ \t-\r])")


class PieceEncoder:
    """Encodes texts piece by piece and remembers pieces, as most words come again and again."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        plain, spaced = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a b", " \n a \t\r\n  b "))
        self.spaceless = plain == spaced

    def ids(self, text: str) -> list[bytes]:
        """The token ids of each piece as little-endian unsigned 32-bit numbers."""
        return self._ids(_PIECE.findall(text))

    def joined(self, text: str) -> bytes:
        """The token ids of the whole text."""
        return b"".join(self._ids((_WORD if self.spaceless else _PIECE).findall(text)))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self.known.get, pieces))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = list({p for p in pieces if p not in self.known})
            for piece, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[piece] = b"".join(i.to_bytes(4, "little") for i in got.ids)
            found = list(map(self.known.__getitem__, pieces))
        return found


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder per tokenizer and Python worker."""
    return PieceEncoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer's JSON file; its text travels to the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _whole(definition: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in batches:
            counts = [len(own.joined(x.as_py() or "")) // 4 for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])
    return count


def chunks(text: str, size: int = CHUNK, overlap: int = OVERLAP) -> Iterator[tuple[int, str, int, int]]:
    """Start, text, and the lengths of the overlaps with the previous and the next chunk."""
    start, shared = 0, 0
    while start + size < len(text):
        cut, width = start + size, overlap
        while cut + width < len(text) and not _CUT.search(text, cut + 1, cut + width):
            width *= 4
        if cut + width >= len(text):
            break
        yield start, text[start:cut + width], shared, width
        start, shared = cut, width
    yield start, text[start:], shared, 0


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 36
    for batch in batches:
        for i in range(len(batch)):
            row += 1
            for start, part, head, tail in chunks(batch.column(2)[i].as_py()):
                yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": batch.column(0)[i].as_py(), "n_bytes": batch.column(1)[i].as_py(),
                                                   "start": start, "part": part, "head": head, "tail": tail}], schema=_PARTS)


_PARTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("start", pa.int64()), ("part", pa.string()),
                    ("head", pa.int64()), ("tail", pa.int64())])


def splice_points(own: PieceEncoder, start: int, part: str, head: int, tail: int) -> tuple[int, int, int]:
    """Tokens between this chunk's two splices, and where in the document they lie (0 at the document's ends)."""
    left = _CUT.search(part, 1, head).start() if head else 0
    right = _CUT.search(part, len(part) - tail + 1, len(part)).start() if tail else len(part)
    at = tokens = 0
    for piece, ids in zip(_PIECE.findall(part), own.ids(part)):
        if left <= at < right:
            tokens += len(ids) // 4
        at += len(piece)
    return tokens, start + left if head else 0, start + right if tail else 0


def _chunked(definition: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in batches:
            found = [splice_points(own, r["start"], r["part"], r["head"], r["tail"]) for r in batch.to_pylist()]
            columns = [pa.array(list(c), pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), *columns],
                                             names=["row", "doc_id", "n_bytes", "n_tokens", "left", "right"])
    return count


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a ``tokenizers`` JSON file whose tokenizer
    never joins a visible character with white space that follows it.  Special
    tokens are not added.  A null text is empty: no bytes and no tokens.
    Repeated rows and null ids are counted like any others.
    """
    definition = read_definition(tokenizer)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_col).alias("text"))
    long = F.coalesce(F.char_length("text") > CHUNK, F.lit(False))
    short = texts.where(~long).mapInArrow(_whole(definition), "doc_id long, n_bytes long, n_tokens long")
    parts = (texts.where(long).mapInArrow(_split, "row long, doc_id long, n_bytes long, start long, part string, head long, tail long")
             .repartition("row", "start").mapInArrow(_chunked(definition), "row long, doc_id long, n_bytes long, n_tokens long, left long, right long"))
    fits = F.sum("left") == F.sum("right")
    spliced = parts.groupBy("row", "doc_id", "n_bytes").agg(
        F.when(fits, F.sum("n_tokens")).otherwise(F.raise_error(F.lit("chunks do not meet")).cast("long")).alias("n_tokens")).drop("row")
    return short.union(spliced).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table with a byte-level tokenizer."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(os.path.join(folder, "documents.parquet")), path)
