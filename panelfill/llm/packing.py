"""Packing tokenized documents into as few fixed-length sequences as possible.

Bin completion by branch and bound: take the longest piece left and search
for the filling that leaves the least room beside it, starting from the
best-fit one.  Pieces of one length are alike, so a filling is used as often as
its pieces last.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.session import new_run_folder, save_table

from .columns import free_names
from .tokens import encoder, read_definition

CAPACITY = 2048
#: Pieces packed together.  A group wastes about one sequence, so larger groups gain nothing that counts.
GROUP = 50_000
#: Pieces tried for one sequence before the best filling so far is taken.
NODES = 2000


def _best_filling(left: np.ndarray, room: int, nodes: int = NODES) -> list[int]:
    """Lengths whose sum comes closest to ``room`` without exceeding it; ``left`` has the pieces left by length.

    The search goes depth-first, longer pieces first, so that its first filling
    is the best-fit one.  It gives up a branch where all pieces that may still
    follow could not leave less room than the best filling so far.  Of the
    last piece of a filling only the longest that fits is tried: a filling with
    a shorter one is dominated by it.
    """
    sizes = np.flatnonzero(left[:room + 1])
    longest = np.zeros(room + 1, np.int64)
    longest[sizes] = sizes
    longest = np.maximum.accumulate(longest).tolist()
    within = np.cumsum(np.arange(room + 1) * left[:room + 1]).tolist()
    smallest = int(sizes[0]) if len(sizes) else room + 1

    best, waste = [], room
    # A branch: the pieces chosen, the room beside them, and the longest piece that may follow.
    stack = [((), room, longest[room])]
    while stack and waste and nodes:
        chosen, rest, piece = stack.pop()
        while piece and chosen.count(piece) >= left[piece]:
            piece = longest[piece - 1]
        if not piece or rest - within[piece] >= waste:
            continue
        nodes -= 1
        after = rest - piece
        if after < waste:
            best, waste = [*chosen, piece], after
        if rest >= 2 * smallest:  # otherwise this is the last piece, and a shorter one is dominated
            stack.append((chosen, rest, longest[piece - 1]))
        if after >= smallest:
            stack.append(((*chosen, piece), after, longest[min(piece, after)]))
    return best


def fill_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """For every piece its sequence (from 0) and its offset there."""
    left = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable")
    following = np.concatenate([[0], np.cumsum(left)])[:-1]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            filling = _best_filling(left, capacity - longest)
            left[longest] += 1
            filling = [longest, *filling]
            times = min(int(left[x]) // filling.count(x) for x in set(filling))
            at = 0
            for x in filling:
                rows = order[following[x]:following[x] + times]
                sequence[rows], offset[rows] = made + np.arange(times), at
                following[x] += times
                left[x] -= times
                at += x
            made += times
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids and an end id, cut only where longer than a sequence.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null text is empty
    and gives the end id alone.
    """
    definition = read_definition(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition)
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = own.joined(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 1 << 24:
                    yield _pieces(rows)
                    rows, held = [], 0
            yield _pieces(rows)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with the sequence each lies in and its offset there; sequences have no gaps.

    ``pieces`` needs a column ``length`` of 1 to ``capacity``; its other
    columns stay, but for any named ``sequence_id`` or ``offset``.  Pieces are dealt at random into groups of about ``GROUP``,
    however many there are, and each group is packed by one task.  An empty
    table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group, = free_names(pieces, "group")
    stored = save_table(pieces, new_run_folder(pieces.sparkSession, "packing"))
    groups = stored.count() // GROUP + 1
    dealt = stored.withColumn(group, F.pmod(F.xxhash64(*stored.columns), F.lit(groups)))

    def fill(table: pa.Table) -> pa.Table:
        sequence, offset = fill_sequences(table.column("length").to_numpy(), capacity)
        named = table.column(group).to_numpy() * (1 << 32) + sequence
        return table.drop([group]).append_column("sequence_id", pa.array(named)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{n}` {t}" for n, t in stored.dtypes)
    return dealt.groupBy(group).applyInArrow(fill, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = tokenized_pieces(docs, tokenizer, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")), path)
