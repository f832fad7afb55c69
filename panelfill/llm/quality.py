"""Quality rules: compression bands, with counts of words, symbols and repeats.

Text that repeats itself compresses far better than prose, and random bytes
hardly compress at all.  A document is rejected when the zstandard ratio of
the whole text, or of one of its fixed chunks, lies outside the band for its
length.  Short texts compress badly in any case, so the bands widen with
length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as W

#: Least UTF-8 bytes, and the lowest and highest ratio allowed from that length on.
#: Prose lies between about 1.4 (short) and 3 (long); the bands leave a margin on both sides.
BANDS = ((0, 0.0, 2.4), (256, 1.15, 2.6), (1024, 1.25, 2.9), (4096, 1.3, 3.2), (65536, 1.35, 3.6))
CHUNK_BYTES = 16384
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_LEADS = (np.arange(256) & 0xC0) != 0x80

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, worst_chunk_ratio double, kept boolean")


def _within(size: int, ratio: float) -> bool:
    low, high = next((low, high) for least, low, high in reversed(BANDS) if size >= least)
    return low <= ratio <= high


def band_verdict(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[bool, float | None, float | None]:
    """Whether the ratios of the text and of its chunks are in their bands, the text's ratio and the highest of a chunk.

    The last chunk takes in a rest of less than half a chunk.
    """
    if not text:
        return True, None, None
    whole = len(text) / len(packer.compress(text))
    ok, worst = _within(len(text), whole), whole
    if len(text) >= CHUNK_BYTES * 3 // 2:
        cuts = list(range(0, len(text) - CHUNK_BYTES // 2, CHUNK_BYTES)) + [len(text)]
        for a, b in zip(cuts, cuts[1:]):
            ratio = (b - a) / len(packer.compress(text[a:b]))
            worst, ok = max(worst, ratio), ok and _within(b - a, ratio)
    return ok, whole, worst


def _repeated_words(words: np.ndarray) -> int:
    """Words inside a window of REPEAT_WORDS words that occurs at least twice in the text."""
    if len(words) <= REPEAT_WORDS:
        return 0
    runs, _ = W.windows(words, np.array([0, len(words)]), REPEAT_WORDS)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(twice)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEAT_WORDS, -1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        ids, rows = batch.column(0), []
        for first, _, data, bounds in W.slices(batch.column(1)):
            starts, ends, before = W.word_bounds(data, bounds)
            hashes = W.hash_words(data, starts, ends, W.SAME)
            space = W.SPACE[data]
            inside = np.concatenate([[0], np.cumsum(_LEADS[data] & ~space)])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
            raw = data.tobytes()
            for i in range(len(bounds) - 1):
                a, b = int(bounds[i]), int(bounds[i + 1])
                own = hashes[before[i]:before[i + 1]]
                repeated = _repeated_words(own)
                failed = len(own) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(own)
                ok, ratio, worst = band_verdict(raw[a:b], packer)
                rows.append((ids[first + i].as_py(), len(own), int(inside[b] - inside[a]), int(symbols[b] - symbols[a]),
                             _repeated_lines(raw[a:b]), repeated, failed, ratio, worst, ok and not failed))
        columns = list(zip(*rows)) or [()] * 10
        kinds = [pa.int64()] * 6 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, compression ratios and the verdict ``kept``.

    A null or empty text has no words, so it fails the base rule; its ratios
    are null.  Repeated rows and null ids give one row each, like any other.
    """
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(_measure, SCHEMA)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes every rule, all columns unchanged, in one pass without a shuffle."""
    at, names = docs.columns.index(text_col), docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = pa.RecordBatch.from_arrays([pa.nulls(len(batch), pa.int64()), batch.column(at)], names=["id", "text"])
            for found in _measure(iter([pair])):
                yield batch.filter(found.column("kept"))

    return plain.mapInArrow(good, plain.schema).toDF(*names)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report over the ``documents`` table of a folder."""
    return quality_report(spark.read.parquet(os.path.join(folder, "documents.parquet")))
