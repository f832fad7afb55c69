"""The replay over time, the backtest and exact positions, on tables written by hand."""

from __future__ import annotations

import datetime as dt
import random
import re

from panelfill.operators.backtest import imputation_backtest
from panelfill.operators.positions import with_positions
from panelfill.plans import jobs, runs
from panelfill.sources.codebook import IndicatorClasses

CLASSES = IndicatorClasses(("R",), ("G",), (), ("KPI_WasSubmitted", "KPI_NSGS_WasSubmitted"), {})
VALUES = "row_id long, endpoint string, doncode string, kpi_code string, kpi_year double, value string, fetched_at timestamp_ntz"
INPUTS = "entity_id string, target int, indicator string, class string, reported double, mean double, carry double"


def test_last_date_equals_the_prepared_target_year(spark, small):
    last = {}
    for r in sorted(jobs.weekly_recalculation(spark, small).collect(), key=lambda r: r.run_date):
        last[r.indicator] = (r.n_reported, r.n_imputed, r.n_missing, r.total)
    now = {}
    for r in jobs.prepare_target_year(spark, small).collect():
        c = now.setdefault(r.indicator, [0, 0, 0, 0.0])
        c[{"reported": 0, "mean": 1, "carry": 1, "missing": 2}[r.method]] += 1
        c[3] += r.value or 0
    assert last == {k: tuple(v) for k, v in now.items()}


def test_backtest_medians_of_odd_and_even_groups(spark, tmp_path):
    cells = [("E1", 2022, "R", "reach", 10.0, 15.0, 99.0), ("E2", 2022, "R", "reach", 100.0, 90.0, None),
             ("E3", 2022, "R", "reach", 0.0, 5.0, 5.0),            # counts in the mean error only
             ("E4", 2022, "R", "reach", 7.0, None, None), ("E5", 2022, "R", "reach", None, 3.0, 3.0),
             ("E1", 2022, "G", "governance", 4.0, 99.0, 4.0), ("E2", 2022, "G", "governance", -4.0, 0.0, 4.0),
             ("E3", 2022, "G", "governance", 10.0, 0.0, 9.0)]
    got = {r.indicator: tuple(r[2:]) for r in imputation_backtest(
        spark.createDataFrame(cells, INPUTS), [2022], ["R", "G", "F"], str(tmp_path / "cells")).collect()}
    # reported, tested, actual and estimated total, mean error, median percentage error
    assert got == {"R": (4, 3, 110.0, 110.0, 20 / 3, 30.0), "G": (3, 3, 10.0, 17.0, 3.0, 10.0), "F": (0, 0, 0.0, 0.0, None, None)}


def test_positions_are_the_ranks_of_a_total_order(spark, tmp_path):
    keys = list(range(5000)) + [-1] * 2000  # two in seven rows are equal
    random.Random(4).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = with_positions(df, ["k"], str(tmp_path / "placed")).collect()
    assert [r.k for r in sorted(got, key=lambda r: r.position)] == sorted(keys)
    assert sorted(r.position for r in got) == list(range(len(keys)))


def scans(df) -> int:
    """How often a plan reads the landed values."""
    return len(re.findall(r"FileScan parquet [^\n]*kpi_values.parquet", df._jdf.queryExecution().executedPlan().toString()))


def test_jobs_scan_the_landed_values_once(spark, small):
    for job in (jobs.impute_target_year, jobs.change_preview, jobs.reporting_coverage, jobs.load_panel):
        assert scans(job(spark, small)) == 1, job.__name__
    plan = jobs.impute_target_year(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan.split("doncode")[0]
