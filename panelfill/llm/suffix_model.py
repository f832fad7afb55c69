"""Language-model scores from a probabilistic suffix tree over words.

Frequent words are symbols of their own; every other word belongs to the
symbol of its last two bytes, and within the symbol its probability follows
its count.  The upper states of the tree are recent symbols (none, one or
two).  A longer one is kept only where its next-symbol distribution diverges
from that of its shorter suffix by more than the cost of storing it.  Below
them every word of the corpus is a state with the counts of all words that
ever followed it.  Each distribution is smoothed with that of the state above.

The upper states are bounded by shares of the corpus: at most
1 / ``SYMBOL_SHARE`` symbols and as many pairs, and at most 1 / ``LISTED_SHARE``
counts per depth.  They travel with the tasks, as do the counts of the most
frequent words and word pairs.  All other words and pairs, however rare and
however many, are counted by a shuffle, together with the places that ask for
them.  No such word or pair has more than a ``SYMBOL_SHARE`` of all tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfill.session import new_run_folder, save_table

from . import words as W

SYMBOL_SHARE = 1e-4
LISTED_SHARE = 1e-6
DEPTH = 2
#: Weight of the shorter state's distribution, in occurrences.
PRIOR = 8.0
#: Words and word pairs with at least this share of the tokens are counted in the tasks, not by the shuffle.
CARRIED_SHARE = 1e-6
#: A word that occurs n times weighs the distribution above it as WEIGHT * n ** POWER occurrences.
WEIGHT, POWER = 2.0, 0.85

END = np.uint64(0x5D0C1E7DE57A9B31)


@dataclass
class Symbols:
    """The alphabet: hashes of frequent words in order, then one symbol per pair of last bytes, then all the rest."""

    words: np.ndarray
    numbers: np.ndarray
    by_ending: np.ndarray
    size: int
    end: int = 0

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        out = self.by_ending[endings]
        at, found = lookup(self.words, hashes)
        out[found] = self.numbers[at[found]]
        return out


@dataclass
class Tree:
    """States by number; state 0 knows nothing.  ``listed`` holds state * alphabet + symbol."""

    symbols: Symbols
    root: np.ndarray
    parents: list[int] = field(default_factory=lambda: [0])
    backoff: list[float] = field(default_factory=lambda: [0.0])
    one: np.ndarray | None = None
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair_states: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    listed: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def log_p(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each symbol in its state."""
        out, rows, state = np.zeros(len(state)), np.arange(len(state)), state.copy()
        parents, backoff = np.array(self.parents), np.array(self.backoff)
        while len(rows):
            at, found = lookup(self.listed, state * self.symbols.size + symbol[rows])
            out[rows[found]] += self.values[at[found]]
            top = ~found & (state == 0)
            out[rows[top]] += self.root[symbol[rows[top]]]
            on = ~found & ~top
            out[rows[on]] += backoff[state[on]]
            rows, state = rows[on], parents[state[on]]
        return out

    def states(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The longest kept state for the two symbols that precede."""
        if self.one is None:
            return np.zeros(len(last), np.int64)
        out = self.one[last]
        at, found = lookup(self.pairs, before * self.symbols.size + last)
        out[found] = self.pair_states[at[found]]
        return out


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in sorted keys, and which were found."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Model:
    """What every task needs: the tree, and the counts of the most frequent words and pairs of symbols."""

    tree: Tree
    n_heads: int
    log_members: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    rare_weight: float

    def scores(self, hashes: np.ndarray, endings: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per token: its count (0 where not carried), whether it is carried, the word before it, its log
        probability as far as known here, the log of the upper states' weighted probability, and whether the pair's count is in it.
        """
        tree, size = self.tree, self.tree.symbols.size
        own = tree.symbols.of(hashes, endings)
        before, last = _history(own, at, tree.symbols.end)
        place, carried = lookup(self.words, hashes)
        n = np.zeros(len(hashes))
        n[carried] = self.counts[place[carried]]
        above = tree.log_p(tree.states(before, last), own) + np.where(own < self.n_heads, 0.0, np.log(n + 1) - self.log_members[own])

        previous = np.concatenate([[END], hashes[:-1]])
        previous[at[:-1]] = END
        place, known = lookup(self.words, previous)
        n_previous, weight = np.zeros(len(hashes)), np.full(len(hashes), self.rare_weight)
        n_previous[known], weight[known] = self.counts[place[known]], self.weights[place[known]]
        weighted = above + np.log(weight)
        # Where the word before is rare, its count comes from the shuffle.
        log_p = weighted - np.where(known, np.log(n_previous + weight), 0.0)
        place, paired = lookup(self.pairs, last * size + own)
        log_p[paired] += np.log1p(self.pair_counts[place[paired]] * np.exp(-weighted[paired]))
        return n, carried, previous, log_p, weighted, paired


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, token hashes with one end per text, their endings, and the tokens before each text."""
    for first, _, data, bounds in W.slices(texts):
        starts, ends, before = W.word_bounds(data, bounds)
        at = before + np.arange(len(before))
        hashes, endings = np.full(at[-1], END, np.uint64), np.zeros(at[-1], np.int64)
        place = np.ones(at[-1], bool)
        place[at[1:] - 1] = False
        hashes[place] = W.hash_words(data, starts, ends)
        if len(starts):
            low = W.LOWER[data[ends - 1]].astype(np.int64)
            endings[place] = low << 8 | np.where(ends - starts > 1, W.LOWER[data[np.maximum(ends - 2, 0)]], 0)
        yield first, hashes, endings, at


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [(h, e) for _, h, e, _ in _tokens(batch.column(0))]
        if parts:
            word, first, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
            ending = np.concatenate([p[1] for p in parts])[first]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)], names=["word", "ending", "n"])


def _history(symbols: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol two before and the symbol before each token; a text starts after ends."""
    last, before = np.full(len(symbols), end, np.int64), np.full(len(symbols), end, np.int64)
    last[1:], before[2:] = symbols[:-1], symbols[:-2]
    last[at[:-1]] = before[at[:-1]] = end
    return before, last


def _count_states(shared, depth: int):
    """Occurrences of a symbol after each state: one symbol, or a listed pair of symbols."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, states = shared.value
        for batch in batches:
            keys = []
            for _, hashes, endings, at in _tokens(batch.column(0)):
                own = symbols.of(hashes, endings)
                before, last = _history(own, at, symbols.end)
                state = last
                if depth == 2:
                    state, found = lookup(states, before * symbols.size + last)
                    state, own = state[found], own[found]
                keys.append(state * symbols.size + own)
            if keys:
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["key", "n"])
    return count


def _grow(tree: Tree, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Add the states that differ enough from their parents; returns each state's number in the tree, or its parent's."""
    size = tree.symbols.size
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    state, symbol = keys // size, keys % size
    above = np.exp(tree.log_p(parents[state], symbol))
    own = (counts + PRIOR * above) / (totals[state] + PRIOR)
    add = lambda x: np.bincount(state, x, len(totals))
    rest, rest_above = np.maximum(1 - add(own), 1e-9), np.maximum(1 - add(above), 1e-9)
    backoff = np.log(rest / rest_above)
    gain = add(counts * np.log(own / above)) + np.maximum(totals - add(counts), 0) * backoff
    kept = (gain > 0.5 * np.log(np.maximum(totals, 2)) * (add(np.ones(len(keys))) + 1)) & (totals > 0)
    numbers = parents.copy()
    numbers[kept] = len(tree.parents) + np.arange(kept.sum())
    tree.parents += parents[kept].tolist()
    tree.backoff += backoff[kept].tolist()
    use = kept[state]
    listed = np.concatenate([tree.listed, numbers[state[use]] * size + symbol[use]])
    values = np.concatenate([tree.values, np.log(own[use])])
    order = np.argsort(listed)
    tree.listed, tree.values = listed[order], values[order]
    return numbers


def _columns(df: DataFrame, *names: str) -> list[np.ndarray]:
    table = df.select(*names).toArrow()
    return [table.column(n).to_numpy() for n in names]


def score_documents(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, held_out, n_tokens, n_known, train_tokens, base_score and score (both log10).

    The model learns from the rows for which the SQL condition ``held_out`` is
    not true.  ``base_score`` is that of single-word frequencies with one added
    to each count.  A null or empty text is one end token.  Repeated rows are
    learnt and scored like any others.  Without training rows every
    probability falls back to equal shares.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "suffix_model")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    train = rows.where("not held_out").select("text")

    counts = save_table(train.mapInArrow(_count_words, "word long, ending long, n long").groupBy("word")
                        .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), f"{folder}/counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n, v = total.n, total.v

    # The alphabet.
    frequent = F.col("n") >= max(1.0, SYMBOL_SHARE * n)
    heads, head_n = _columns(counts.where(frequent), "word", "n")
    heads = heads.view(np.uint64)
    order = np.argsort(heads)
    heads, head_n = heads[order], head_n[order]
    ending, class_n, class_v = _columns(counts.where(~frequent).groupBy("ending").agg(F.sum("n").alias("c"), F.count("*").alias("v")),
                                        "ending", "c", "v")
    own = class_n >= SYMBOL_SHARE * n
    other = len(heads) + int(own.sum())
    by_ending = np.full(1 << 16, other, np.int64)
    by_ending[ending[own]] = len(heads) + np.arange(own.sum())
    symbols = Symbols(heads, np.arange(len(heads)), by_ending, other + 1)
    at, found = lookup(heads, np.array([END]))
    symbols.end = int(at[0]) if found[0] else int(by_ending[0])
    occurs = np.concatenate([head_n, class_n[own], [class_n[~own].sum()]]).astype(float)
    # A word's share of its symbol; besides the known words, a class has one place for unknown ones.
    members = np.concatenate([head_n, (class_n + class_v + 1)[own], [(class_n + class_v)[~own].sum() + 1]]).astype(float)
    tree = Tree(symbols, np.log(members / members.sum()))

    # The states, one depth after the other.
    least = max(2.0, LISTED_SHARE * n)
    states, totals, parents, known = np.zeros(0, np.int64), occurs, np.zeros(symbols.size, np.int64), None
    for depth in range(1, DEPTH + 1):
        shared = spark.sparkContext.broadcast((symbols, states))
        found = (train.mapInArrow(_count_states(shared, depth), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= least))
        keys, times = _columns(found, "key", "n")
        numbers = _grow(tree, keys, times.astype(float), totals, parents)
        if depth == 1:
            tree.one = numbers
            exact = (keys // symbols.size < len(heads)) & (keys % symbols.size < len(heads)) & (times >= CARRIED_SHARE * n)
            order = np.argsort(keys[exact])
            pairs, pair_n = keys[exact][order], times[exact][order].astype(float)
            often = (times >= SYMBOL_SHARE * n) & (numbers[keys % symbols.size] > 0)
            order = np.argsort(keys[often])
            states, totals = keys[often][order], times[often][order].astype(float)
            parents = numbers[states % symbols.size]
        else:
            tree.pairs, tree.pair_states = states, numbers

    # The most frequent words and pairs are counted here, all others by the shuffle below.
    least = max(1.0, CARRIED_SHARE * n)
    common, common_n = _columns(counts.where(F.col("n") >= least), "word", "n")
    common = common.view(np.uint64)
    order = np.argsort(common)
    common, common_n = common[order], common_n[order].astype(float)
    typical = counts.where(F.col("n") < least).agg((F.sum(F.col("n") * F.log("n")) / F.sum("n")).alias("x")).first().x
    rare_weight = WEIGHT * float(np.exp(typical or 0.0)) ** POWER
    model = spark.sparkContext.broadcast(Model(tree, len(heads), np.log(members), common, common_n, WEIGHT * common_n ** POWER,
                                               pairs, pair_n, rare_weight))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, endings, at in _tokens(batch.column(3)):
                n, carried, _, log_p, _, _ = model.value.scores(hashes, endings, at)
                known, plain, learnt = (np.add.reduceat(x, at[:-1]) for x in (carried.astype(np.int64), np.log10(n + 1), log_p))
                own = batch.slice(first, len(at) - 1)
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), own.column(2), pa.array(np.diff(at)), pa.array(known),
                                                  pa.array(plain), pa.array(learnt)],
                                                 names=["row", "doc_id", "held_out", "n_tokens", "known", "plain", "learnt"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, endings, at in _tokens(batch.column(3)):
                _, carried, previous, _, weighted, paired = model.value.scores(hashes, endings, at)
                rows, held = (batch.column(i).slice(first, len(at) - 1).to_numpy(zero_copy_only=False) for i in (0, 2))
                left = np.flatnonzero(~paired)
                text = np.searchsorted(at, left, "right") - 1
                pair = W.mix(previous[left] * np.uint64(3) ^ hashes[left])
                key = np.where(carried[left], pair, hashes[left])
                after = np.where(carried[left], np.uint64(0), previous[left] | np.uint64(1))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(after.view(np.int64)), pa.array(rows[text]),
                                                  pa.array(weighted[left].astype(np.float32)), pa.array(~held[text].astype(bool))],
                                                 names=["key", "after", "row", "weighted", "learn"])

    # A rare word is its own key, with the word before it in ``after``; any other pair is one key.
    keyed = rows.select(F.xxhash64("doc_id", "held_out", "text").alias("row"), "doc_id", "held_out", "text")
    asked = (keyed.mapInArrow(ask, "key long, after long, row long, weighted float, learn boolean")
             .repartition("key").sortWithinPartitions("key", "after"))
    learnt = F.sum(F.col("learn").cast("long"))
    rare = F.col("after") != 0
    more = (asked.withColumn("times", learnt.over(Window.partitionBy("key", "after"))).withColumn("n", learnt.over(Window.partitionBy("key")))
            .select("row", F.log1p(F.col("times") * F.exp(-F.col("weighted") - F.when(rare, F.log(F.col("n") + 1.0)).otherwise(0.0))).alias("pair"),
                    F.when(rare, F.log(F.col("n") + 1.0)).alias("word"), F.when(rare, F.log(F.col("n") + F.lit(rare_weight))).alias("state"),
                    (rare & (F.col("n") > 0)).cast("long").alias("known"))
            .groupBy("row").agg(F.sum("pair").alias("pairs"), F.coalesce(F.sum("word"), F.lit(0.0)).alias("words"),
                                F.coalesce(F.sum("state"), F.lit(0.0)).alias("states"), F.sum("known").alias("also")))
    # Equal rows share a key, so their sums hold each of them once.
    alike = F.count("*").over(Window.partitionBy("row"))
    scored = keyed.mapInArrow(sum_up, f"row long, doc_id {dict(rows.dtypes)['doc_id']}, held_out boolean, n_tokens long, known long, "
                                      "plain double, learnt double").withColumn("alike", alike)
    part = lambda name: F.coalesce(F.col(name) / F.col("alike"), F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + part("also").cast("long")).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("plain") + part("words") / float(np.log(10)) - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        ((F.col("learnt") + part("pairs") + part("words") - part("states")) / float(np.log(10))).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table; a seventh of the documents, picked by their id, is held out."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return score_documents(docs, "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")
