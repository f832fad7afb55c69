"""Reading landed value text: numbers, flags, the current text of a cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional fraction and exponent, after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when the text parses: a decimal number, or true/false in any case."""
    t = F.trim(_col(text))
    return t.rlike(NUMBER_PATTERN) | F.lower(t).isin("true", "false")


def parse_value(text: Column | str) -> Column:
    """Landed text to double: numbers as such, true/false as 1/0, all else NULL.

    Blanks around the text are ignored; '', 'n/a', 'nan', 'inf', '1,234' and
    dates give NULL, so NaN never enters the panel.
    """
    t = F.trim(_col(text))
    low = F.lower(t)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(low == "true", F.lit(1.0))
        .when(low == "false", F.lit(0.0))
    )


def flag_value(parsed: Column | str) -> Column:
    """A submission flag: 1 or 0 when the parsed value is exactly that, else NULL."""
    v = _col(parsed)
    return F.when(v == 1.0, F.lit(1)).when(v == 0.0, F.lit(0)).cast("int")


def to_publish_value(value: Column | str) -> Column:
    """Truncate toward zero to a 64-bit integer; NULL, NaN and overflow stay NULL."""
    return _col(value).try_cast("long")


def current_text(value: Column | str = "value", fetched_at: Column | str = "fetched_at",
                 row_id: Column | str = "row_id") -> Column:
    """Aggregate: the latest non-null text of a cell (ties to the first landed row).

    ``max_by`` is a declarative aggregate, so Spark combines it map-side before
    the shuffle; a cell re-saved thousands of times costs one row per task.
    """
    v = _col(value)
    order = F.when(v.isNotNull(), F.struct(_col(fetched_at), -_col(row_id)))
    return F.max_by(v, order)


def landing_order(fetched_at: Column | str = "fetched_at", row_id: Column | str = "row_id") -> Column:
    """One number that grows with the landing time and, at equal times, falls with the row id.

    Microseconds since 1970 times 10^19, less the row id.  A number of fixed
    width lets Spark aggregate by hash, where a struct would make it sort.
    """
    since = _col(fetched_at).cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    micros = (since.cast("interval second").cast("decimal(18,6)") * F.lit(1_000_000)).cast("decimal(18,0)")
    return micros * F.lit("10000000000000000000").cast("decimal(20,0)") - _col(row_id)


def current_number(value: Column | str = "value", fetched_at: Column | str = "fetched_at",
                   row_id: Column | str = "row_id") -> Column:
    """Aggregate: the parsed ``current_text`` of a cell, for uses that need no text."""
    v = _col(value)
    return F.max_by(parse_value(v), F.when(v.isNotNull(), landing_order(fetched_at, row_id)))
