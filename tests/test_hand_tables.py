"""Rules on small landed tables written by hand, with the rows that they must give."""

from __future__ import annotations

import datetime as dt

from panelfill.operators import impute, prepare, publish, reconcile
from panelfill.operators.panel import namesake_entities, pivot_first
from panelfill.sources.codebook import IndicatorClasses, indicator_classes

DAY = dt.datetime(2024, 1, 1)
REQUESTS = "kpicode string, year int, don_code string, value long, source string, user string"
POSTS = "post_id long, log_id long, posted_at timestamp_ntz, kpicode string, don_code string, value string, source string, year int, status int, message string"


def at(days: int) -> dt.datetime:
    return DAY + dt.timedelta(days=days)


def test_overrides_last_one_wins_and_may_clear(spark):
    cells = spark.createDataFrame([("E1", 2023, "K1", 5, "NSI", "reported"), ("E1", 2023, "K2", None, "I", "missing"), ("E2", 2023, "K1", 7, "I", "mean"), ("E3", 2023, "K1", 9, "I", "mean")],
                                  "entity_id string, period int, indicator string, value long, source string, method string")
    overrides = spark.createDataFrame([
        (1, "E1", "K1", 2023, 10, at(1)), (2, "E1", "K1", 2023, 11, at(2)),  # two for one cell
        (3, "E1", "K2", 2023, 20, at(1)), (4, "E1", "K2", 2023, 21, at(1)),  # a tie on time: the larger id
        (5, "E2", "K1", 2023, None, at(1)), (6, "E9", "K1", 2023, 1, at(1)), (7, "E3", "K9", 2023, 1, at(1)), (8, "E3", "K1", 2022, 1, at(1))],
        "override_id long, doncode string, kpi_code string, year int, value long, entered_at timestamp_ntz")
    got = {(r.entity_id, r.indicator): (r.value, r.source) for r in prepare.apply_overrides(cells, overrides, 2023, ["K1", "K2"]).collect()}
    assert got == {("E1", "K1"): (11, "NSI"), ("E1", "K2"): (21, "I"), ("E2", "K1"): (None, "I"), ("E3", "K1"): (9, "I")}


def test_replies_settle_the_requests_of_their_run(spark):
    requests = spark.createDataFrame([(f"K{k}_IP", 2023, "E1", k, "I", "u") for k in range(1, 6)], REQUESTS)
    replies = spark.createDataFrame([
        (1, at(1), "K1_IP", "E1", 2023, 500, "busy"), (2, at(2), "K1_IP", "E1", 2023, 200, ""), (3, at(3), "K1_IP", "E1", 2023, 200, "again"),
        (4, at(1), "K2_IP", "E1", 2023, 400, "bad"), (5, at(2), "K2_IP", "E1", 2023, None, None), (6, at(1), "K3_IP", "E1", 2022, 200, ""), (7, at(1), "K9_IP", "E1", 2023, 400, "")],
        "reply_id long, replied_at timestamp_ntz, kpicode string, don_code string, year int, status int, message string")
    got = {r.kpicode: (r.outcome, r.n_replies, r.status, r.replied_at) for r in publish.settle_requests(requests, replies).collect()}
    assert got["K1_IP"] == ("accepted", 3, 200, at(2)) and got["K2_IP"] == ("refused", 2, None, at(2)) and got["K3_IP"] == ("unanswered", 0, None, None)
    assert [r.kpicode for r in publish.accepted_requests(requests, replies).collect()] == ["K1_IP"]
    assert sorted(r.reply_id for r in publish.refusals(requests, replies).collect()) == [1, 4, 5]


def test_resume_skips_only_what_this_run_got_accepted(spark):
    requests = spark.createDataFrame([(f"K{k}_IP", 2023, "E1", None if k == 5 else k, "I", "u") for k in range(1, 7)], REQUESTS)
    posts = spark.createDataFrame([
        (1, 1, at(5), "K1_IP", "E1", "1", "I", 2023, 200, ""), (2, 1, at(1), "K2_IP", "E1", "2", "I", 2023, 200, ""), (3, 1, at(5), "K3_IP", "E1", "33", "I", 2023, 200, ""),
        (4, 1, at(5), "K4_IP", "E1", "4", "I", 2023, 500, "no"), (5, 1, at(5), "K5_IP", "E1", "", "I", 2023, 200, "")], POSTS)
    assert sorted(r.kpicode for r in publish.publish_resume(requests, posts, at(3)).collect()) == ["K2_IP", "K3_IP", "K4_IP", "K6_IP"]
    assert [r.post_id for r in publish.publish_failures(posts).collect()] == [4]


def test_repeated_posts_need_two_runs(spark):
    posts = spark.createDataFrame([(1, 1, at(1), "K1_IP", "E1", "1", "I", 2023, 200, ""), (2, 2, at(2), "K1_IP", "E1", "2", "I", 2023, 200, ""),
                                   (3, 1, at(1), "K2_IP", "E1", "1", "I", 2023, 200, ""), (4, 1, at(2), "K2_IP", "E1", "1", "I", 2023, 200, "")], POSTS)
    assert [(r.kpicode, r.n_runs, r.n_values, r.last_value) for r in publish.repeated_posts(posts).collect()] == [("K1_IP", 2, 2, "2")]


def test_wide_panel_keeps_the_survey_order(spark, small):
    classes = indicator_classes(spark.read.parquet(f"{small}/indicator_codebook.parquet"))
    empty = spark.createDataFrame([], "entity_id string, period int, indicator string, raw string, value double")
    assert pivot_first(empty, classes).columns[2:5] == ["KPI_ReachShelter_CPD", "KPI_ReachHealth_CPD", "KPI_ReachWater_CPD"]


OVERRIDES = "override_id long, doncode string, kpi_code string, year int, value long, entered_at timestamp_ntz"


def test_override_report_lists_the_winner_of_each_cell(spark):
    cells = spark.createDataFrame([("E1", "K1", 5), ("E2", "K1", 7), ("E3", "K1", None)], "entity_id string, indicator string, value long")
    overrides = spark.createDataFrame([
        (1, "E1", "K1", 2023, 10, at(1)), (2, "E1", "K1", 2023, 12, at(1)),  # a tie on time: the larger id
        (3, "E2", "K1", 2023, None, at(1)),                                  # clears the cell
        (4, "E3", "K1", 2023, 3, at(1)), (5, "E9", "K1", 2023, 1, at(1))], OVERRIDES)  # an unknown entity
    got = {r.entity_id: (r.old, r.new, r.difference, r.override_id, r.n_overrides)
           for r in prepare.override_report(cells, overrides, 2023, ["K1"]).collect()}
    assert got == {"E1": (5, 12, 7, 2, 2), "E2": (7, None, None, 3, 1), "E3": (None, 3, None, 4, 1)}


def test_forced_entities_are_filled_though_they_submitted(spark):
    classes = IndicatorClasses((), ("K1",), ("K2",), ("KPI_WasSubmitted", "KPI_NSGS_WasSubmitted"), {})
    entities = spark.createDataFrame([("E1",), ("E2",)], "entity_id string")
    values = [(e, y, k, v) for e in ("E1", "E2", "E9") for y, k, v in
              [(2022, "K1", 4.0), (2022, "K2", 5.0), (2023, "KPI_WasSubmitted", 1.0), (2023, "KPI_NSGS_WasSubmitted", 1.0)]]
    observations = spark.createDataFrame(values, "entity_id string, period int, indicator string, value double")
    forced = spark.createDataFrame([("E1",), ("E9",)], "entity_id string")  # the second is not registered
    inputs = impute.fill_inputs(entities, observations, classes, [2023], forced=forced)
    got = {(r.entity_id, r.indicator): (r.value, r.method) for r in impute.impute_target_year(inputs).collect()}
    assert got == {("E1", "K1"): (4.0, "carry"), ("E1", "K2"): (5.0, "carry"), ("E2", "K1"): (None, "missing"), ("E2", "K2"): (None, "missing")}


def test_older_diff_counts_cleared_cells_as_changed(spark):
    final = spark.createDataFrame([
        ("E1", "K1", None, None, "I", "override"), ("E2", "K1", None, None, "I", "missing"), ("E3", "K1", 4, 4, "NSI", "reported"),
        ("E4", "K1", 4, 5, "NSI", "reported"), ("E1", "K2", 4, None, "NSI", "reported")],  # K2 was never published
        "entity_id string, indicator string, value long, current long, source string, method string")
    got = {(r.entity_id, r.indicator): r.changed for r in reconcile.legacy_diff_carried(final).collect()}
    assert got == {("E1", "K1"): True, ("E2", "K1"): False, ("E3", "K1"): False, ("E4", "K1"): True}


def test_namesakes_are_found_after_trimming(spark):
    entities = spark.createDataFrame([("E2", "Red"), ("E1", " Red "), ("E3", "red"), ("E4", None), ("E5", None)], "entity_id string, entity_name string")
    assert [tuple(r) for r in namesake_entities(entities).collect()] == [("Red", 2, ["E1", "E2"])]
