"""Worked imputation and diff cases, target year 2022.

Each series is one entity; its class decides the indicator column.  The
class rules look back over 2019-2021; the whole-column rule loads
2018-2022 and gates per column, so all series are loaded together.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelfill.operators import impute as imp
from panelfill.operators import publish as pub
from panelfill.operators import reconcile as rec
from panelfill.operators.prepare import prepare_target_year
from panelfill.sources.codebook import IndicatorClasses
from panelfill.sources.observations import scan_numbers
from panelfill.spec import DEFAULT_SPEC

N = None
COLUMN = {"reach": "reach_x", "governance": "gov_x", "finance": "fin_x"}
CLASSES = IndicatorClasses(reach=("reach_x",), governance=("gov_x",), finance=("fin_x",),
                           metadata=("KPI_NSGS_WasSubmitted", "KPI_WasSubmitted"),
                           types={"KPI_WasSubmitted": "flag", "KPI_NSGS_WasSubmitted": "flag"})
YEARS = [2018, 2019, 2020, 2021, 2022]

# (case, class, values 2018..2022, submitted, gov_submitted, class-rule result, whole-column result)
CASES = [
    (1, "reach", [N, N, 200000, 500000, N], N, N, 350000, 350000),
    (2, "governance", [N, N, 150, N, N], 0, 0, 150, 150),
    (3, "reach", [N, 1, 2, 2, N], 0, 0, 1, 1),
    (4, "reach", [N, 10, 20, 30, N], 1, 1, N, 20),
    (5, "finance", [N, 10, 20, 30, N], 1, 0, N, 30),
    (6, "governance", [N, 10, 20, 30, N], 1, N, 30, 30),
    (7, "governance", [N, 10, 20, 30, N], 1, 1, N, 30),
    (8, "finance", [N, 7, N, N, N], 0, 0, 7, 7),
    (9, "finance", [7, N, N, N, N], 0, 0, N, N),
    (10, "reach", [100, 10, 20, 30, N], 0, 0, 20, 40),
    (11, "reach", [N, N, N, 9, N], 0, 0, 9, N),
    (12, "reach", [N, 10, 20, 30, 0], 0, 0, 0, 0),
    (13, "finance", [N, 1, 2, 3, 10323894987.9], 1, 1, 10323894987, 10323894987),
    (14, "governance", [7, N, N, N, N], 1, 0, N, 7),
    (15, "reach", [N, -1, -2, -2, N], 0, 0, -1, -1),
    (16, "reach", [N, N, N, N, N], N, N, N, N),
]


def entity(case: int) -> str:
    return f"E{case:02d}"


@pytest.fixture(scope="module")
def inputs(spark):
    entities = spark.createDataFrame([(entity(c[0]),) for c in CASES], "entity_id string")
    obs = []
    for case, cls, values, sub, gov, _, _ in CASES:
        for year, v in zip(YEARS, values):
            if v is not None:
                obs.append((entity(case), year, COLUMN[cls], float(v)))
        if sub is not None:
            obs.append((entity(case), 2022, "KPI_WasSubmitted", float(sub)))
        if gov is not None:
            obs.append((entity(case), 2022, "KPI_NSGS_WasSubmitted", float(gov)))
    observations = spark.createDataFrame(obs, "entity_id string, period int, indicator string, value double")
    return entities, observations


def _by_case(rows):
    return {r["entity_id"]: r["value"] for r in rows}


def test_class_rules(spark, inputs):
    entities, observations = inputs
    filled = imp.impute(imp.fill_inputs(entities, observations, CLASSES, [2022], DEFAULT_SPEC).drop("target"))
    prepared = prepare_target_year(filled, 2022).collect()
    own = {entity(c[0]): COLUMN[c[1]] for c in CASES}
    got = {r["entity_id"]: r["value"] for r in prepared if r["indicator"] == own[r["entity_id"]]}
    assert got == {entity(c[0]): c[5] for c in CASES}
    sources = {r["entity_id"]: r["source"] for r in prepared if r["indicator"] == own[r["entity_id"]]}
    assert {e for e, s in sources.items() if s == "NSI"} == {"E12", "E13"}


def test_whole_column_rule(spark, inputs, tmp_path):
    entities, observations = inputs
    grid = entities.select("entity_id", F.explode(F.array(*[F.lit(y) for y in YEARS])).alias("period"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(c) for c in COLUMN.values()])).alias("indicator"))
    panel = grid.join(observations, ["entity_id", "period", "indicator"], "left")
    flags = spark.createDataFrame([(entity(c[0]), c[3], c[4]) for c in CASES],
                                  "entity_id string, submitted int, gov_submitted int")
    filled = imp.impute_whole_column(panel, flags, CLASSES, 2022, str(tmp_path / "series")).where(F.col("period") == 2022).collect()
    own = {entity(c[0]): COLUMN[c[1]] for c in CASES}
    got = {r["entity_id"]: (None if r["value"] is None else int(r["value"]))
           for r in filled if r["indicator"] == own[r["entity_id"]]}
    assert got == {entity(c[0]): c[6] for c in CASES}


def test_readme_examples(spark, inputs):
    """150 carried over a gap; the mean of 200,000 and 500,000 is 350,000."""
    entities, observations = inputs
    rows = imp.fill_inputs(entities, observations, CLASSES, [2022], DEFAULT_SPEC).where(
        F.col("entity_id").isin("E01", "E02")).collect()
    by = {(r["entity_id"], r["indicator"]): r for r in rows}
    assert by[("E01", "reach_x")]["mean"] == 350000.0
    assert by[("E02", "gov_x")]["carry"] == 150.0


# (new, current, changed, delta, material, sent with zeros skipped)
DIFF_CASES = [
    (5, 5, False, 0, False, False),
    (8, 5, True, 3, True, True),
    (8, N, True, 8, True, True),
    (N, 5, True, -5, True, True),
    (N, N, False, N, False, False),
    (0, N, True, 0, False, False),
    (0, 5, True, -5, True, False),
]


def test_diff_cases(spark):
    final = spark.createDataFrame([(f"D{i}", "gov_x", new, "I", "carry") for i, (new, *_rest) in enumerate(DIFF_CASES)],
                                  "entity_id string, indicator string, value bigint, source string, method string")
    published = spark.createDataFrame([(f"D{i}", 2022, "gov_x", cur) for i, (_, cur, *_r) in enumerate(DIFF_CASES)],
                                      "entity_id string, period int, indicator string, current bigint")
    diff = rec.diff_published(final, published, 2022)
    changed = {r["entity_id"]: r["changed"] for r in diff.collect()}
    assert changed == {f"D{i}": c[2] for i, c in enumerate(DIFF_CASES)}
    preview = {r["entity_id"]: r["delta"] for r in rec.change_preview(diff, published, 2022, changed_only=False).collect()}
    assert preview == {f"D{i}": c[3] for i, c in enumerate(DIFF_CASES)}
    material = {r["entity_id"] for r in rec.material_changes(rec.change_preview(diff, published, 2022)).collect()}
    assert material == {f"D{i}" for i, c in enumerate(DIFF_CASES) if c[4]}
    sent = {r["don_code"] for r in pub.skip_zeros(pub.publish_requests(diff, 2022, "u")).collect()}
    assert sent == {f"D{i}" for i, c in enumerate(DIFF_CASES) if c[5]}


def test_zone_totals(spark):
    """Published against reported totals per zone, on hand-built landed rows."""
    import datetime as dt

    t = [dt.datetime(2023, 3, d) for d in range(1, 6)]
    # (doncode, endpoint, code, year, value, fetched_at); row ids follow list order.
    rows = [
        ("A", "KpiValue", "x", 2022.0, "10", t[0]),
        ("A", "KpiValue", "x", 2022.0, "12.7", t[1]),       # revised: 12 after truncation
        ("A", "KpiImputedValue", "x_IP", 2022.0, "12", t[2]),
        ("A", "KpiValue", "x", 2021.0, "99", t[0]),         # another year
        ("B", "KpiImputedValue", "x_IP", 2022.0, "7.9", t[2]),
        ("C", "KpiValue", "x", 2022.0, "  5 ", t[0]),
        ("C", "KpiImputedValue", "x_IP", 2022.0, "", t[2]),
        ("D", "KpiValue", "x", 2022.0, "n/a", t[0]),
        ("E", "KpiValue", "x", 2022.0, "100", t[0]),        # not in the registry
        ("F", "KpiValue", "x", 2022.0, "3", t[0]),
        ("F", "KpiValue", "x", 2022.0, None, t[1]),          # a null landing does not replace 3
        ("F", "KpiImputedValue", "x_IP", 2022.0, "3.0", t[2]),
        ("F", "KpiImputedValue", "x_IP", 2022.0, "4", t[3]),
        ("F", "KpiImputedValue", "x", 2022.0, "50", t[3]),   # unsuffixed published code
        ("F", "KpiValue", "x_IP", 2022.0, "60", t[3]),       # suffixed reported code
        (None, "KpiValue", "x", 2022.0, "70", t[0]),
        ("H", "KpiValue", "x", 2022.0, "8", t[4]),
        ("H", "KpiValue", "x", 2022.0, "9", t[4]),           # same time: the first row wins
        ("I", "KpiValue", "x", 2022.0, "-2.5", t[0]),
        ("I", "KpiImputedValue", "x_IP", 2022.0, "-2", t[2]),
    ]
    kpi_values = spark.createDataFrame(
        [(i, i, e, d, c, y, v, f) for i, (d, e, c, y, v, f) in enumerate(rows)],
        "row_id bigint, request_id bigint, endpoint string, doncode string, kpi_code string, kpi_year double, "
        "value string, fetched_at timestamp_ntz")
    entities = spark.createDataFrame(
        [("A", "Z1"), ("B", "Z1"), ("D", "Z1"), ("F", "Z1"), ("C", None), ("G", "Z2"), ("H", "Z2"), ("I", "Z2")],
        "entity_id string, zone string")
    out = rec.zone_totals_published(kpi_values, entities, ["x"], [2022])
    got = {r["zone"]: tuple(r)[3:] for r in out.collect()}
    # n_entities, n_reported, reported_total, n_published, published_total, difference, n_mismatch
    assert got == {
        "Z1": (4, 2, 15, 3, 23, 8, 2),
        None: (1, 1, 5, 0, 0, -5, 1),
        "Z2": (3, 2, 6, 1, -2, -8, 1),
    }
    assert out.columns == ["zone", "period", "indicator", "n_entities", "n_reported", "reported_total",
                           "n_published", "published_total", "difference", "n_mismatch"]


def test_value_jumps(spark):
    """Jumps of more than ten times either way; zeros and missing values at the edges."""
    # (entity, new, previous, flagged)
    cases = [
        ("J1", 1000, 99, True),     # just over ten times
        ("J2", 990, 99, False),     # exactly ten times is not a jump
        ("J3", 5, 100, True),       # down twenty times
        ("J4", 0, 13100, True),     # zero against non-zero
        ("J5", 7, 0, True),         # non-zero against zero: no ratio
        ("J6", 0, 0, False),
        ("J7", None, 500, False),   # cleared cell: not compared
        ("J8", 500, None, False),   # nothing published last year
        ("J9", -2000, 100, True),   # sign ignored for the size
    ]
    diff = spark.createDataFrame([(e, "x", n, p, "reported", True) for e, n, p, _ in cases],
                                 "entity_id string, indicator string, new bigint, previous bigint, "
                                 "method string, changed boolean")
    got = {r["entity_id"]: r["ratio"] for r in rec.value_jumps(diff).collect()}
    assert set(got) == {e for e, *_rest, flagged in cases if flagged}
    assert got["J1"] == pytest.approx(1000 / 99) and got["J4"] == 0.0 and got["J5"] is None


def test_fill_inputs_stay_in_all_partitions(spark, inputs):
    entities, observations = inputs
    filled = imp.fill_inputs(entities, observations, CLASSES, [2022])
    assert filled.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_numbers_are_grouped_by_one_short_key(spark):
    landed = spark.createDataFrame(
        [(1, "KpiValue", "A", "y", 2021.0, "1", 1), (2, "KpiValue", "A", "y", 2021.0, "2", 2), (3, "KpiValue", "A", "x", 2023.0, "3", 1),
         (4, "KpiImputedValue", "A", "x", 2023.0, "4", 1), (5, "KpiImputedValue", "B", "x", 2021.0, None, 1), (6, "KpiValue", "B", "z", 2021.0, "5", 1),
         (7, "KpiValue", "B", "x", 2022.0, "6", 1), (8, "Other", "B", "x", 2021.0, "7", 1), (9, "KpiValue", None, "x", 2021.0, "8", 1)],
        "row_id long, endpoint string, doncode string, kpi_code string, kpi_year double, value string, day int"
    ).withColumn("fetched_at", F.make_timestamp_ntz(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    numbers = scan_numbers(landed, ["KpiValue", "KpiImputedValue"], ["x", "y", "x"], [2023, 2021])
    assert {tuple(r) for r in numbers.collect()} == {
        ("KpiValue", "A", 2021, "y", 2.0), ("KpiValue", "A", 2023, "x", 3.0), ("KpiImputedValue", "A", 2023, "x", 4.0),
        ("KpiImputedValue", "B", 2021, "x", None)}
    keys = numbers._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [", 1)[1].split("]", 1)[0]
    assert keys.count(",") == 1
    assert scan_numbers(landed, ["KpiValue"], [], [2021]).count() == 0
