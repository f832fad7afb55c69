"""Chat formatting with marked turns that can be read back exactly.

Every turn is rendered, parsed again and compared with its source.  The parser
accepts control strings only as the marks of a turn, so text or a role that
holds them, or looks like escaped ones, is escaped until the comparison holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_CONTROL = re.compile(r"<(\\*)\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")


def escape_text(text: str) -> str:
    """One more backslash inside each control string, so that it no longer is one."""
    return _CONTROL.sub(r"<\\\1|\2|>", text)


def unescape_text(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def escape_role(role: str) -> str:
    return escape_text(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape_text(role.replace("%0A", "\n").replace("%25", "%"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text; raises ValueError on anything between turns and on control strings inside them."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or any(mark in part for part in found.groups() for mark in (START, END)):
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(found[1]), unescape_text(found[2])))
        at = found.end()
    return turns


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its (escaped) text starts and ends in it."""
    own_role, own_text = role, text
    if not _reads_back(f"{START}{own_role}\n{END}\n", role, ""):
        own_role = escape_role(role)
    if not _reads_back(f"{START}{own_role}\n{own_text}{END}\n", role, text):
        own_text = escape_text(text)
    formatted = f"{START}{own_role}\n{own_text}{END}\n"
    if not _reads_back(formatted, role, text):
        raise ValueError("a turn can't be read back")
    start = len(START) + len(own_role) + 1
    return formatted, start, start + len(own_text)


def _render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        made = [(*render(r, t), r == LEARNT_ROLE) for r, t in zip(roles, texts)]
        columns = [[m[0] for m in made], [m[1] if m[3] else None for m in made], [m[2] if m[3] else None for m in made]]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.int64())], names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end) for every row of (conv_id, turn, role, text).

    A conversation's training text is its ``formatted`` parts joined in the
    order of ``turn`` (equal turns in the order of the parts themselves).  The
    loss covers the assistant's texts, in code points of the part; it is null
    for other roles.  A null role or text is empty.
    """
    plain = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return plain.mapInArrow(_render_all, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads parts back in order and keeps running digests, so that a conversation of any length fits."""
    now, done = None, []

    def close() -> None:
        if now:
            done.append({"conv_id": now[0], "n_turns": now[1], "turns_sha256": now[2].hexdigest(), "loss_chars": now[3],
                         "loss_sha256": now[4].hexdigest(), "formatted_chars": now[5]})

    for batch in batches:
        for conv, formatted, start, end in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
            if now is None or now[0] != conv:
                close()
                now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(formatted):
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learnt = unescape_text(formatted[start:end])
                now[3] += len(learnt)
                now[4].update(learnt.encode())
            now[5] += len(formatted)
        yield pa.RecordBatch.from_pylist(done, schema=_DIGESTS)
        done = []
    close()
    yield pa.RecordBatch.from_pylist(done, schema=_DIGESTS)


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: turns, learnt text and their SHA-256 digests.

    Takes the result of ``format_turns``; rows without a conversation id count as one conversation.
    """
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
