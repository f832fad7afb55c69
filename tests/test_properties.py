"""Properties of the run over the landed tables, and the shape of its plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelfill.operators import impute as imp
from panelfill.operators import publish as pub
from panelfill.operators import reconcile as rec
from panelfill.plans import jobs
from panelfill.plans.survey import Survey

from conftest import rows_of

T = 2023


def test_second_run_after_publishing_is_empty(spark, small):
    s = Survey(spark, small)
    final = s.final(T).cache()
    published = s.published([T])
    requests = pub.publish_requests(rec.diff_published(final, published, T), T, "u")
    assert requests.count() > 0
    after = pub.apply_publish(published, requests, T)
    assert rec.diff_published(final, after, T).where("changed").count() == 0


def test_zero_skipping_rerun_returns_only_the_withheld_zeros(spark, small):
    s = Survey(spark, small)
    final = s.final(T).cache()
    published = s.published([T])
    sent = pub.skip_zeros(pub.publish_requests(rec.diff_published(final, published, T), T, "u"))
    after = pub.apply_publish(published, sent, T)
    again = pub.publish_requests(rec.diff_published(final, after, T), T, "u").collect()
    assert again and all(r["value"] == 0 for r in again)


def test_reported_values_are_kept_and_fills_stay_in_range(spark, small):
    s = Survey(spark, small)
    inputs = s.target_inputs(T)
    filled = imp.impute(inputs).collect()
    assert all(r["value"] == r["reported"] for r in filled if r["method"] == "reported")
    history = (s.observations(s.classes.imputable, [T - 3, T - 2, T - 1]).where(F.col("value").isNotNull())
               .groupBy("entity_id", "indicator").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    bounds = {(r["entity_id"], r["indicator"]): (r["lo"], r["hi"]) for r in history.collect()}
    for r in filled:
        if r["method"] in ("mean", "carry"):
            lo, hi = bounds[(r["entity_id"], r["indicator"])]
            assert lo - 1e-9 <= r["value"] <= hi + 1e-9


def test_only_the_target_year_is_output(spark, small):
    out = jobs.impute_all_years(spark, small, [2021, 2022, 2023])
    assert {r[0] for r in out.select("period").distinct().collect()} == {2021, 2022, 2023}
    one = jobs.prepare_target_year(spark, small, 2022).collect()
    many = out.where("period = 2022").collect()
    cols = ["entity_id", "period", "indicator", "value", "source", "method"]
    assert rows_of(one, cols) == rows_of(many, cols)


def test_partitioning_does_not_change_results(spark, small):
    s = Survey(spark, small)
    obs = s.observations(s.classes.imputable + [s.spec.submitted_flag, s.spec.section_flag], [2020, 2021, 2022, 2023])
    cols = ["entity_id", "indicator", "class", "reported", "value", "method"]
    a = imp.impute_target_year(imp.fill_inputs(s.entities, obs.repartition(1), s.classes, [T]).drop("target"))
    b = imp.impute_target_year(imp.fill_inputs(s.entities.repartition(5), obs.repartition(13, "indicator"),
                                               s.classes, [T]).drop("target"))
    assert rows_of(a.collect(), cols) == rows_of(b.collect(), cols)


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scans(plan: str, table: str) -> list[str]:
    """The PushedFilters of every scan of a landed table in a plan."""
    out = []
    for part in plan.split(") Scan parquet")[1:]:
        lines = {ln.split(":", 1)[0]: ln.split(":", 1)[1] for ln in part.splitlines() if ":" in ln}
        if f"{table}.parquet" in lines.get("Location", ""):
            out.append(lines.get("PushedFilters", ""))
    return out


def test_flagship_plan_scans_values_once_with_pushed_filters_and_no_python(spark, small):
    plan = _plan(jobs.impute_target_year(spark, small))
    assert "EvalPython" not in plan
    scans = _scans(plan, "kpi_values")
    assert len(scans) == 1
    assert "In(kpi_year, [2020.0,2021.0,2022.0,2023.0])" in scans[0] and "EqualTo(endpoint,KpiValue)" in scans[0]


def test_multi_year_backfill_still_scans_values_once(spark, small):
    assert len(_scans(_plan(jobs.backfill(spark, small)), "kpi_values")) == 1
