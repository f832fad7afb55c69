"""Lenient reading of submission dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def submission_date(text: Column) -> Column:
    """'YYYY-MM-DD', 'YYYY-MM-DDTHH:MM:SS' or day-first 'DD/MM/YYYY' to a date.

    Anything else, including NULL, gives NULL.  Each layout is tested with a
    pattern before parsing, so no text is read by the wrong layout.
    """
    t = F.trim(text)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss"))))
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.to_date(F.try_to_timestamp(t, F.lit("dd/MM/yyyy"))))
    )


def submission_month(text: Column) -> Column:
    """Month (1-12) of a submission date, whatever its calendar year."""
    return F.month(submission_date(text))
