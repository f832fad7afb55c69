"""Names and keys: published codes, row keys, audit file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelfill.spec import DEFAULT_SPEC


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def published_name(code: Column | str, suffix: str = DEFAULT_SPEC.published_suffix) -> Column:
    """Indicator code to its published code: ``KPI_GB_Tot`` -> ``KPI_GB_Tot_IP``."""
    return F.concat(_col(code), F.lit(suffix))


def base_name(code: Column | str, suffix: str = DEFAULT_SPEC.published_suffix) -> Column:
    """Published code back to the indicator code; only a final suffix is removed."""
    return F.regexp_replace(_col(code), re.escape(suffix) + "$", "")


def row_key(entity: Column | str, period: Column | str) -> Column:
    """Entity code followed by the year as a decimal with one zero: ``DAB000012342021.0``."""
    return F.concat(_col(entity), _col(period).cast("string"), F.lit(".0"))


def run_stamp(period: Column | str | int, run_ts: Column) -> Column:
    """Audit file name of a run: ``imputed_values_<year>_<dd_MM_yyyy_HH_mm_ss>.csv``."""
    p = F.lit(period) if isinstance(period, int) else _col(period)
    return F.concat(F.lit("imputed_values_"), p.cast("string"), F.lit("_"),
                    F.date_format(run_ts, "dd_MM_yyyy_HH_mm_ss"), F.lit(".csv"))
