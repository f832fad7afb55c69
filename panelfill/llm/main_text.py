"""Main text of web pages: the contiguous region with the highest score.

A page is a sequence of words and tags.  Words score positive and tags
negative, and one linear scan finds the region with the highest sum.  The
weights are log odds counted on labelled pages: how often words and each tag
lie inside and outside of the main text.  An element that never holds main
text (a menu, an advert, reader comments) counts as a single tag, wherever it
stands, and its words are left out.  An element that holds an article is never
left out, whatever its name, unless it is the reader comments after an article.
If most of the best region lies in an article element, the main text is that
element, from its first word to its last.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages, at most, on which the weights are counted.
LABELLED = 1000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>|[^<]+|<""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements that never hold main text.
_ASIDE = set("head nav footer aside form button select menu dialog label object audio video canvas".split())
#: Reader comments, whose single comments may be articles themselves.
_COMMENTS = set("comment comments discussion disqus replies respond responses".split())
#: An element's class, id or role that says the same.
_ASIDE_NAMES = set("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
cookies discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promotion related replies
respond responses share sharing sidebar social sponsor sponsored subscribe teaser teasers toolbar widget""".split())
_BLOCKS = set("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav
ol p pre section summary table tbody td tfoot th thead tr ul aside""".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: the next of the same kind, or a block, ends them.
_OPEN_END = set("p li dt dd td th tr option".split())


def read_tokens(page: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, value, block): words with kind "text", or a tag with its name, "/" for an end tag; nothing from inside an element without main text."""
    held, asides, depth = [], {}, Counter()  # asides: open elements to leave out, with where their content starts in held
    article, seen, comments = 0, False, None
    for found in _TOKEN.finditer(page):
        name = found[3]
        if name is None:
            if not found[0].startswith("<") or found[0] == "<":
                held.append(("text", found[0], False))
        else:
            name, end = name.lower(), bool(found[2])
            if not end and name in _BLOCKS and ("p", 1) in asides:
                _close(("p", 1), asides, held)
            if not end:
                depth[name] = 1 if name in _OPEN_END else depth[name] + 1
            own = name, depth[name]
            if end:
                depth[name] = max(0, depth[name] - 1)
            if end and own in asides:
                _close(own, asides, held)
            else:
                held.append((name, "/" if end else "", name in _BLOCKS))
            if name == "main" or name == "article" and comments not in asides:
                article = max(0, article + (-1 if end else 1))
                seen = seen or end or name == "article"
                if not end:
                    asides.clear()
            elif not end and name not in _VOID and name not in ("html", "body", "article") and own not in asides:
                names = {w for x in _NAMED.findall(found[4]) for w in "".join(x).lower().split()} if "=" in found[4] else set()
                if name in _ASIDE or name == "header" and not article or names & _ASIDE_NAMES or found[4] and _HIDDEN.search(found[4]):
                    asides[own] = len(held)
                    if seen and names & _COMMENTS and comments not in asides:
                        comments = own
        if not asides:
            yield from held
            held.clear()
    yield from held[:next(iter(asides.values()), None)]


def _close(element: tuple[str, int], asides: dict[tuple[str, int], int], held: list) -> None:
    """Leave out an element's content, with all elements still open in it."""
    while element in asides:
        _, start = asides.popitem()
        del held[start:]


def count_kinds(page: str) -> Counter:
    """(kind, inside) counts of a page whose main text is marked as its only article element."""
    counts, inside = Counter(), False
    for kind, value, _ in read_tokens(page):
        if kind == "article":
            inside = not inside
        elif kind == "text":
            counts[kind, inside] += len(value.split())
        else:
            counts[kind, inside] += 1
    return counts


def weigh(counts: Counter) -> dict[str, float]:
    """Log odds of each kind being inside; words stay positive and tags negative."""
    totals = {side: sum(n for (_, i), n in counts.items() if i == side) + 1 for side in (True, False)}
    weights = {}
    for kind in {k for k, _ in counts}:
        odds = log((counts[kind, True] + 0.5) / totals[True]) - log((counts[kind, False] + 0.5) / totals[False])
        weights[kind] = min(max(odds, 0.5), 5.0) if kind == "text" else min(max(odds, -3.0), -0.01)
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, joined by empty lines."""
    blocks, best, total, start, region = [[]], 0.0, 0.0, 0, (0, 0)
    articles, opened, depth = [], 0, 0
    for kind, value, block in read_tokens(page):
        if kind == "text":
            total += len(value.split()) * weights.get(kind, 1.0)
            blocks[-1].append(value)
        else:
            total += weights.get(kind, -0.3)
            if kind == "article":
                if value and depth == 1:
                    articles.append((opened, len(blocks)))
                elif not value and not depth:
                    opened = len(blocks)
                depth = max(0, depth + (-1 if value else 1))
            if block:
                blocks.append([])
            elif kind == "br":
                blocks[-1].append(" ")
        if total > best:
            best, region = total, (start, len(blocks))
        if total <= 0:
            total, start = 0.0, len(blocks) - 1
    if depth:
        articles.append((opened, len(blocks)))
    if articles:
        words = [sum(len(x.split()) for x in b) for b in blocks]
        shared = [sum(words[max(a, region[0]):min(b, region[1])]) for a, b in articles]
        if 2 * sum(shared) > sum(words[slice(*region)]):
            region = articles[shared.index(max(shared))]
    parts = (" ".join(html.unescape("".join(b)).split()) for b in blocks[region[0]:region[1]])
    return "\n\n".join(p for p in parts if p)


def learn_weights(pages: DataFrame, html_col: str = "html", most: int = LABELLED) -> dict[str, float]:
    """Weights from at most ``most`` pages that mark their main text as their only article element."""
    page = F.col(html_col)
    marked = pages.where(F.regexp_count(F.lower(page), F.lit("<article[ >]")) == 1).select(page.alias("page"), F.xxhash64(page).alias("hash"))
    # Hashes alone are sorted; then only the pages picked are read.  Copies of a page count once.
    last = marked.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    picked = marked.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("page")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                counts += count_kinds(page)
        yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": n} for (k, i), n in counts.items()],
                                         schema=pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    rows = picked.mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n")).collect()
    return weigh(Counter({(r["kind"], r["inside"]): r["n"] for r in rows}))


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html") -> DataFrame:
    """All columns but the page, and ``text``: its main text, empty for a null page or one without any.

    A column ``text`` of the pages is replaced.  Repeated rows stay; an empty table gives no rows.
    """
    names = [c for c in pages.columns if c not in (html_col, "text")]
    plain = pages.select(html_col, *names).toDF("page", *[f"c{i}" for i in range(len(names))])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, weights) if p else "" for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=[*batch.schema.names[1:], "text"])

    kinds = ", ".join(f"{n} {t}" for n, t in plain.dtypes[1:])
    return plain.mapInArrow(extract, f"{kinds}, text string".lstrip(", ")).toDF(*names, "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table, with its length."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
