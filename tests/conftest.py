"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import math
import os
import tempfile
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of landed tables at a scale ('sf0.001', 'sf0.01', 'sf0.1' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("panelfill-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelfill-tests-"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):  # the last digits of large sums depend on the order of their terms
        return None if math.isnan(v) else round(v, 6) if abs(v) < 1e6 else float(f"{v:.13g}")
    if isinstance(v, (dt.date, dt.datetime)) or hasattr(v, "isoformat"):
        import pandas as pd
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    """Comparable, order-free form of result rows (dicts or Rows)."""
    return sorted(repr(tuple(_norm(r[c]) for c in columns)) for r in records)


def pandas_rows(df):
    import pandas as pd
    out = []
    for rec in df.astype(object).where(pd.notna(df), None).to_dict("records"):
        out.append(rec)
    return out
