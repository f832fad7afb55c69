"""Incremental and streaming jobs end where one full load ends, however they are stopped."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from panelfill.plans import jobs, runs
from panelfill.plans.ingest import IncrementalObservations

from conftest import rows_of

OBS = ["entity_id", "period", "indicator", "raw", "value", "n_rows"]
REQUESTS = ["kpicode", "year", "don_code", "value", "source", "user"]


def test_incremental_ingest_any_batches(spark, small, tmp_path):
    kv = spark.read.parquet(f"{small}/kpi_values.parquet")
    expected = rows_of(jobs.scan_observations(spark, small).collect(), OBS)
    ids = sorted(r[0] for r in kv.select("row_id").collect())
    for n, bounds in enumerate([[None], [ids[100], ids[101], ids[5000], None]]):
        folder = str(tmp_path / f"state{n}")
        for b in bounds:
            IncrementalObservations(spark, folder).consume(kv, b)
        assert rows_of(IncrementalObservations(spark, folder).observations().collect(), OBS) == expected


def test_incremental_ingest_resumes_after_stops_before_and_during_commits(spark, small, tmp_path):
    kv = spark.read.parquet(f"{small}/kpi_values.parquet")
    folder = tmp_path / "state"
    (folder / "commits" / "1-stopped").mkdir(parents=True)  # stopped while writing its first commit
    ids = kv.agg(F.percentile_approx("row_id", [k / 11 for k in range(1, 11)])).first()[0]
    for k, bound in enumerate([*ids, None, None]):
        IncrementalObservations(spark, str(folder)).consume(kv, bound)
        (folder / "commits" / f"{k + 2}-stopped" / "_temporary").mkdir(parents=True)
    job = IncrementalObservations(spark, str(folder))
    assert len(job.last_commit()["states"]) < 9
    assert rows_of(job.observations().collect(), OBS) == rows_of(jobs.scan_observations(spark, small).collect(), OBS)


def test_ingest_started_again_on_its_folder_counts_no_row_twice(spark, small, tmp_path):
    expected = rows_of(jobs.scan_observations(spark, small).collect(), OBS)
    for batches in (2, 5):  # the second start has bounds below the committed position
        got = runs.restart_ingest(spark, small, batches=batches, out=str(tmp_path / "state")).collect()
        assert rows_of(got, OBS) == expected


def _landed_without(spark, source, landed, entity):
    """A copy of the tables whose registry lacks an entity."""
    for table in ("indicator_codebook", "kpi_values", "manual_overrides"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(str(landed / f"{table}.parquet"))
    pages = spark.read.parquet(f"{source}/entity_pages.parquet")
    pages.where(~F.contains("body", F.lit(entity))).write.parquet(str(landed / "entity_pages.parquet"))
    return pages.where(F.contains("body", F.lit(entity)))
