"""Column functions: value parsing, flags, names, deltas, dates, audit layouts."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from panelfill.functions import (base_name, flag_value, is_number_text, parse_value,
                                 published_name, row_key, run_stamp, submission_month,
                                 to_publish_value)


def test_parse_value_numbers_flags_and_junk(spark):
    cases = [("1234", 1234.0), ("1234.0", 1234.0), (" 12 ", 12.0), ("-7", -7.0), ("+3.5", 3.5),
             ("1e3", 1000.0), ("10234567.25", 10234567.25), ("true", 1.0), ("FALSE", 0.0), ("True ", 1.0),
             ("", None), ("n/a", None), ("-", None), ("unknown", None), ("nan", None), ("NaN", None),
             ("inf", None), ("1,234", None), ("2024-03-05", None), ("05/03/2024", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_value("t")).collect()]
    assert got == [v for _, v in cases]
    ok = [r[0] for r in df.select(is_number_text("t")).collect()]
    assert ok == [(v is not None) if t is not None else None for t, v in cases]


def test_flag_value_is_exactly_one_or_zero(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (2.0,), (0.5,), (None,)], "v double")
    assert [r[0] for r in df.select(flag_value("v")).collect()] == [1, 0, None, None, None]


def test_publish_value_truncates_toward_zero(spark):
    df = spark.createDataFrame([(10323894987.9,), (-1.5,), (1.9999,), (None,), (float("nan"),), (1e300,)], "v double")
    assert [r[0] for r in df.select(to_publish_value("v")).collect()] == [10323894987, -1, 1, None, None, None]


def test_published_and_base_names(spark):
    df = spark.createDataFrame([("KPI_GB_Tot",), ("KPI_IP_Tot_IP",), ("KPI_IPX",)], "c string")
    pub = [r[0] for r in df.select(published_name("c")).collect()]
    assert pub == ["KPI_GB_Tot_IP", "KPI_IP_Tot_IP_IP", "KPI_IPX_IP"]
    base = [r[0] for r in df.select(base_name("c")).collect()]
    assert base == ["KPI_GB_Tot", "KPI_IP_Tot", "KPI_IPX"]


def test_row_key_and_run_stamp(spark):
    df = spark.createDataFrame([("DAB00001234", 2021)], "e string, p int")
    assert df.select(row_key("e", "p")).first()[0] == "DAB000012342021.0"
    ts = F.lit(dt.datetime(2024, 7, 13, 15, 3, 57)).cast("timestamp_ntz")
    assert df.select(run_stamp(2023, ts)).first()[0] == "imputed_values_2023_13_07_2024_15_03_57.csv"


def test_submission_month_reads_three_layouts(spark):
    texts = ["2024-03-05", "2023-11-02T10:22:31", "05/01/2024", " 2024-02-29 ", "2024-02-30", "n/a", None, "2024/03/05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(submission_month(F.col("t"))).collect()] == [3, 11, 1, 2, None, None, None, None]


def _long_log(spark, n=6000):
    """One made-up vertical audit file; cutting it anew for each of its cells takes minutes."""
    content = "".join(f",0\n0,DAA{i:08d}\n1,KPI_GB_Tot_IP\n2,{i}\n" for i in range(n))
    return spark.createDataFrame([(1, "imputed_values_2022_07_01_2024_14_48_20.csv", content)], "log_id bigint, file_name string, content string")


POSTS = "log_id bigint, don_code string, kpicode string, status int, posted_at timestamp_ntz"
