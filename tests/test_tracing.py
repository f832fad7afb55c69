"""Past runs replayed and undone, and values traced to their records, on tables written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from panelfill.operators.publish import latest_run, undo_requests
from panelfill.operators.tracing import current_records, trend_breakdown, value_lineage
from panelfill.sources.codebook import IndicatorClasses

CLASSES = IndicatorClasses(("R",), ("G",), (), ("KPI_WasSubmitted", "KPI_NSGS_WasSubmitted"), {})
VALUES = "row_id long, endpoint string, doncode string, kpi_code string, kpi_year double, value string, fetched_at timestamp_ntz"
POSTS = "post_id long, log_id long, posted_at timestamp_ntz, kpicode string, don_code string, value string, source string, year int, status int"
OVERRIDES = "override_id long, doncode string, kpi_code string, year int, value long, entered_at timestamp_ntz"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def values(spark, rows):
    """Rows of (entity, code, year, value, time), with 'KpiImputedValue' for codes that end in _IP."""
    return spark.createDataFrame([(k, "KpiImputedValue" if c.endswith("_IP") else "KpiValue", e, c, float(y), v, t)
                                  for k, (e, c, y, v, t) in enumerate(rows)], VALUES)


def registry(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "entity_id string")


def test_undo_restores_what_was_public_before_the_run(spark):
    posts = spark.createDataFrame([(k, *row, 2023, status) for k, (*row, status) in enumerate([
        (1, at(1), "A_IP", "E", "1", "NSI", 200), (2, at(5), "A_IP", "E", "2", "I", 200), (2, at(6), "A_IP", "E", "3", "I", 200),
        (2, at(5), "B_IP", "E", "9", "I", 200),                                                    # landed before: 8
        (2, at(5), "C_IP", "E", "9", "I", 200), (1, at(7), "C_IP", "E", "5", "I", 200),            # changed since
        (2, at(5), "D_IP", "E", "9", "I", 500),                                                    # never accepted
        (2, at(5), "F_IP", "E", "9", "I", 200),                                                    # nothing was public
        (1, at(2), "G_IP", "E", "4", "NSI", 200), (2, at(5), "G_IP", "E", " 4", "I", 200),         # the same value again
        (1, at(3), "H_IP", "E", "", "I", 200), (2, at(8), "H_IP", "E", "6", "I", 200)])], POSTS)   # a clear, at the time of a landing
    landed = values(spark, [("E", "A_IP", 2023, "77", at(0)), ("E", "B_IP", 2023, "7", at(1)), ("E", "B_IP", 2023, "8.0", at(2)),
                            ("E", "B_IP", 2023, "9", at(5)), ("E", "H_IP", 2023, "5", at(3))])
    assert latest_run(posts) == 2
    got = {r.kpicode: (r.value, r.source, r.undone) for r in undo_requests(posts, landed, 2, "u").collect()}
    assert got == {"A_IP": (1, "NSI", 3), "B_IP": (8, "I", 9), "F_IP": (None, "I", 9), "H_IP": (None, "I", 6)}
    assert undo_requests(posts, landed, 99, "u").count() == 0


def test_lineage_lists_the_records_behind_each_method(spark):
    landed = values(spark, [
        ("E1", "R", 2020, "10", at(1)), ("E1", "R", 2022, "20", at(1)), ("E1", "R", 2022, "30", at(2)), ("E1", "R", 2021, "n/a", at(2)),
        ("E1", "G", 2021, "7", at(1)), ("E1", "G", 2022, "8", at(1)), ("E2", "R", 2023, "5", at(3)), ("E2", "R", 2022, "4", at(3)), ("E2", "G", 2023, "1", at(1))])
    records = current_records(landed, ["R", "G"], range(2020, 2024))
    imputed = spark.createDataFrame([("E1", "R", "mean", 2022), ("E1", "G", "carry", 2022), ("E2", "R", "reported", 2022), ("E2", "G", "reported", None), ("E3", "R", "missing", None)],
                                    "entity_id string, indicator string, method string, carry_period int")
    corrections = spark.createDataFrame([(1, "E2", "G", 2023, 3, at(1)), (2, "E2", "G", 2023, None, at(2)), (3, "E9", "G", 2023, 1, at(1))], OVERRIDES)
    got = {tuple(r) for r in value_lineage(imputed, records, corrections, 2023, ["R", "G"]).collect()}
    assert got == {("E1", "R", "mean", 0, 2020, at(1), 10.0), ("E1", "R", "mean", 2, 2022, at(2), 30.0), ("E1", "G", "carry", 5, 2022, at(1), 8.0),
                   ("E2", "R", "reported", 6, 2023, at(3), 5.0), ("E2", "G", "override", 2, 2023, at(2), None)}


def test_trend_breakdown_is_exact_beyond_64_bits(spark):
    large = 2 ** 63 - 1
    cells = [("E1", 2022, large, "reported"), ("E1", 2023, 5, "reported"), ("E2", 2022, large, "reported"), ("E2", 2023, 7, "reported"),
             ("E3", 2022, None, "missing"), ("E3", 2023, 9, "mean"), ("E4", 2022, 4, "carry"), ("E4", 2023, None, "missing")]
    got = {(r.kind_before, r.kind_now): tuple(r[4:]) for r in trend_breakdown(
        spark.createDataFrame([(e, "R", y, v, m) for e, y, v, m in cells], "entity_id string, indicator string, period int, value long, method string"), [2023]).collect()}
    assert got == {("reported", "reported"): (2, Decimal(2 * large), Decimal(12), Decimal(12 - 2 * large)),
                   ("missing", "imputed"): (1, Decimal(0), Decimal(9), Decimal(9)), ("imputed", "missing"): (1, Decimal(4), Decimal(0), Decimal(-4))}
