"""Empty tables, repeated rows, and columns named like those that the operators make."""

from __future__ import annotations

import os
import random

import pytest

from panelfill.llm import archives, chat, decontamination, main_text, near_duplicates, packing, quality, repeated_passages, suffix_model, tokens

CLASHING = ["removed", "_mark", "_id", "run_id", "hit_id", "hit_mark", "group", "sequence_id", "mark", "row", "n_words", "node"]
DOCS = "doc_id long, text string, " + ", ".join(f"{c} int" for c in CLASHING)
TURNS = "conv_id long, turn long, role string, text string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices([f"w{i}x" for i in range(400)], k=n))


def docs(spark, rows):
    return spark.createDataFrame([(*r, *range(len(CLASHING))) for r in rows], DOCS)


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_filters_keep_columns_whatever_their_names(spark):
    passage = "\n".join(prose(k, 12) for k in range(6))
    table = docs(spark, [(1, passage), (2, "Own start\n" + passage), (3, prose(9, 60)), (3, prose(9, 60)), (4, None)])
    benchmark = spark.createDataFrame([("i", prose(9, 60)[:200].rsplit(" ", 1)[0])], "item_id string, text string")
    cleaned = repeated_passages.remove_repeated_passages(table, removed="gone")
    assert cleaned.columns == table.columns + ["gone"]
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: passage, 2: "Own start", 3: prose(9, 60), 4: None}
    assert repeated_passages.remove_repeated_passages(table).columns.count("removed") == 1
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert near_duplicates.drop_near_duplicates(table).columns == table.columns and quality.keep_good(table).columns == table.columns


def test_packing_keeps_a_column_named_group(spark):
    pieces = spark.createDataFrame([(k, 5, k) for k in range(9)] + [(1, 5, 1)] * 3, "group int, length long, offset long")
    packed = packing.pack(pieces, 20).toPandas()
    assert sorted(packed["group"]) == sorted([*range(9), 1, 1, 1]) and packed.groupby("sequence_id")["length"].sum().max() <= 20


def test_main_text_replaces_a_column_text(spark):
    pages = spark.createDataFrame([(1, "old", "<article><p>One two.</article>")] * 2, "page_id long, text string, html string")
    got = main_text.extract_main_text(pages, {})
    assert got.columns == ["page_id", "text"] and [r.text for r in got.collect()] == ["One two."] * 2


ARTICLE = """<h1>Short title</h1><div class="row"><div>Lead.</div></div><p>{}</p><ul><li>First</li><li>Second</li></ul>
<table><tr><td><div><div>Cell</div></div></td></tr></table><div><div>End.</div></div>"""


@pytest.mark.parametrize("after", ["", "<p>Copyright by the site, all of its rights reserved here</p>", "<div><div><div>See more of it</div></div></div>"])
def test_article_comes_whole_and_alone(after):
    """Tags weigh as on pages that use them for adverts only, so the best region alone would lose both ends."""
    weights = {"text": 0.5, "div": -3.0, "li": -3.0, "td": -3.0, "p": -0.01}
    page = f"<html><body><nav>Home</nav><p>Before it</p><article>{ARTICLE.format(prose(1, 40))}</article>{after}</body></html>"
    assert main_text.main_text(page, weights).split("\n\n") == ["Short title", "Lead.", prose(1, 40), "First", "Second", "Cell", "End."]


def test_teasers_do_not_replace_a_text_outside_of_them():
    page = f"<body><div><p>{prose(1, 80)}</p></div><article><p>A teaser</p></article></body>"
    assert main_text.main_text(page, {}).startswith(prose(1, 80))


def test_large_groups_are_split_and_still_match_all_pairs(spark):
    """Copies of copies: many are near to a few others only, in groups above the size that is compared whole."""
    draw, texts = random.Random(3), [prose(1, 200).split()]
    for k in range(260):
        own = list(texts[draw.randrange(len(texts))])
        for at in draw.sample(range(200), draw.choice([2, 5, 9])):
            own[at] = f"new{k}"
        texts.append(own)
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[i:i + 4]) for i in range(197)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table, width=4).collect()}
    assert sum(got[k] == g for k, g in enumerate(group)) >= 0.98 * len(group)
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table, width=4, complete=True).collect()}
    assert sum(whole[k] == g for k, g in enumerate(group)) >= 0.98 * len(group)


def test_splitting_large_groups_loses_no_link(spark, monkeypatch):
    """Every group counts as large here, so splitting alone would part near texts."""
    monkeypatch.setattr(near_duplicates, "SMALL_PART", 1)
    texts = []
    for k in range(20):  # made-up pairs of near texts, all from one passage but too far from each other's pairs
        own = prose(2, 200).split()
        for at in range(k % 30, 200, 30):
            own[at] = f"new{k}"
        texts += [own, [*own[:196], "another", "end", "of", f"text{k}"]]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table, width=4).collect()}
    assert got == {k: k - k % 2 for k in range(40)}


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = docs(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert decontamination.contamination_report(none, benchmark).count() == 0
    assert decontamination.contamination_report(docs(spark, [(1, "a b")]), benchmark).first().contaminated is False
    assert suffix_model.score_documents(none, "false").count() == 0
    assert quality.keep_good(none).count() == 0
    assert packing.packed_documents(none, tokenizer()).count() == 0
    assert chat.conversation_digests(chat.format_turns(spark.createDataFrame([], TURNS))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages, main_text.learn_weights(pages)).count() == 0
