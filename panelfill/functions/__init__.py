"""Column expressions shared by the operators; all are built-in Spark functions."""

from panelfill.functions.values import (
    current_text,
    flag_value,
    is_number_text,
    parse_value,
    to_publish_value,
)
from panelfill.functions.naming import base_name, published_name, row_key, run_stamp
from panelfill.functions.dates import submission_date, submission_month

__all__ = [
    "base_name",
    "current_text",
    "flag_value",
    "is_number_text",
    "parse_value",
    "published_name",
    "row_key",
    "run_stamp",
    "submission_date",
    "submission_month",
    "to_publish_value",
]
