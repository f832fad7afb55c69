"""Source mixing, whitening and clustering against plain versions, on small and odd tables."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from panelfill.llm.centroids import cluster, nearest, vantage_tree
from panelfill.llm.mixing import mix_sources, mixed_documents
from panelfill.llm.spectra import Spectrum
from panelfill.llm.whitening import whiten

DOCS = "doc_id long, text string, source string, size int, target string, position int, rank int, _part int"
VECTORS = "vec_id long, embedding array<float>, x int, component int, cluster int"


def documents(spark, rows):
    """Documents with further columns that share names with helper columns."""
    return spark.createDataFrame([(k, text, source, 1, "t", 2, 3, 4) for k, text, source in rows], DOCS)


def plain_targets(sizes: dict, weights, most) -> dict:
    """Shares the words out by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        above = {s for s in names if s not in full and share[s] > most * sizes[s]}
        if not above:
            return share
        full |= above


def test_mix_meets_the_targets(spark):
    draw = random.Random(5)
    rows = [(k, "w " * int(draw.paretovariate(1)) if k % 9 else None, draw.choice(["a", "a", "a", "é", "B", None, "tiny"][:6 if k > 4 else 7]))
            for k in range(3000)] + [(9000 + k, "one word \x0b two", "tiny") for k in range(3)] + [(9990, " ", "empty")]
    docs = documents(spark, rows)
    got = mix_sources(docs, seed=1).collect()
    size = {k: len([w for w in (t or "").replace("\x0b", " ").split(" ") if w]) for k, t, _ in rows}
    sizes, largest = {}, {}
    for k, _, s in rows:
        sizes[s] = sizes.get(s, 0) + size[k]
        largest[s] = max(largest.get(s, 0), size[k])
    targets = plain_targets(sizes, (1, 2, 3), 3)
    taken = dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for r in got:
        assert r["size"] == size[r.doc_id] and r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], abs_tol=1e-6)
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes), (taken, targets)
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(5), seed=1).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert mixed_documents(docs, seed=1).count() == sum(again.values())


def test_mix_of_repeated_rows_and_of_no_rows(spark):
    docs = documents(spark, [(1, "a b c", "s")] * 10)
    assert sorted(r.copies for r in mix_sources(docs).collect()) == [1] * 10
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).columns == docs.columns


@pytest.mark.parametrize("kind", ["normal", "few", "equal", "flat", "one"])
def test_rank_one_updates_give_the_scatter_matrix(kind):
    draw = np.random.default_rng(3)
    rows = {"normal": draw.normal(size=(400, 12)) * np.logspace(0, -5, 12), "few": draw.integers(-2, 3, (7, 12)).astype(float),
            "equal": np.eye(12), "flat": np.c_[draw.normal(size=(90, 5)), np.ones((90, 7))], "one": np.ones((1, 12))}[kind]
    parts = []
    for part in np.array_split(rows, 3):
        parts.append(Spectrum(12))
        for block in np.array_split(part, 2):
            if len(block):
                parts[-1].add_rows(block)
    whole = parts[0]
    whole.merge(parts[1])
    whole.merge(parts[2])
    away = rows - rows.mean(0)
    scale = max(1.0, np.abs(away.T @ away).max())
    assert whole.n == len(rows) and np.allclose(whole.mean, rows.mean(0))
    assert np.abs(whole.vectors @ np.diag(whole.values) @ whole.vectors.T - away.T @ away).max() < 1e-13 * scale
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(12)).max() < 1e-13


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, 1, 2, 3) for k, v in rows], VECTORS)


ODD = [(900, None), (901, [None] * 6), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, [1.0]), (905, []), (906, [1e30] * 6)]


def test_whitening_of_distinct_vectors(spark):
    draw = np.random.default_rng(7)
    data = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    data[200:] = data[5]  # a third of all rows are one vector
    got = whiten(vectors(spark, [(k, v.tolist()) for k, v in enumerate(data)] + ODD).repartition(6), components=4).toPandas()
    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    away = distinct - distinct.mean(0)
    variances, axes = np.linalg.eigh(away.T @ away / n)
    assert len(got) == 300 * 4 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-7)
    assert np.allclose(got.groupby("component")["explained"].first(), variances[::-1][:4] / variances.sum())
    assert (got.groupby("vec_id")["deviation"].first().to_numpy() == np.square(n * x - sums).sum(1)).all()


def test_whitening_without_variance_and_without_rows(spark):
    same = whiten(vectors(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in sorted(same)] == [
        (1, 1, 1, 0, None), (1, 2, 1, 0, None), (2, 1, 1, 0, None), (2, 2, 1, 0, None)]
    assert whiten(vectors(spark, ODD[:4])).count() == 0


def test_tree_finds_the_nearest_and_the_smaller_of_ties():
    draw = np.random.default_rng(2)
    for k in (1, 2, 8, 50):
        points, x = draw.integers(-4, 5, (k, 3)), draw.integers(-6, 7, (2000, 3))
        away = np.square(x[:, None] - points).sum(2)
        who, least = nearest(vantage_tree(points), x)
        assert (who == away.argmin(1)).all() and (least == away.min(1)).all()


def test_clusters_match_plain_rounds(spark):
    data = np.random.default_rng(9).normal(size=(400, 6)).astype(np.float32)
    data[250:] = data[3]
    found, centroids = cluster(vectors(spark, [(k, v.tolist()) for k, v in enumerate(data)] + ODD), k=5, size=6)
    x = np.floor(1024 * data.astype(float)).astype(np.int64)
    order = sorted(range(400), key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())
    plain = x[order[:5]]
    for _ in range(10):
        who = np.square(x[:, None] - plain).sum(2).argmin(1)
        plain = np.array([x[who == c].sum(0) // (who == c).sum() if (who == c).any() else plain[c] for c in range(5)])
    away = np.square(x[:, None] - plain).sum(2)
    assert (centroids == plain).all()
    assert {tuple(r) for r in found.collect()} == {(k, int(away[k].argmin()), int(away[k].min())) for k in range(400)}
    few, own = cluster(vectors(spark, [(1, [0.5]), (1, [0.5])]), size=1)
    assert few.count() == 2 and len(own) == 2 and cluster(vectors(spark, ODD), size=6)[0].count() == 0
