"""Column expressions used by the staging and mart models.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.  NULL in gives NULL out unless a docstring
says otherwise.
"""
from tarmac.functions.jsontext import json_text, localized_label, to_json_value
from tarmac.functions.money import to_money
from tarmac.functions.text import trim_text, upper_trim
from tarmac.functions.timeparts import (
    date_key,
    date_names,
    date_parts,
    days_between,
    is_weekend,
    minutes_between,
    month_key,
    to_instant,
)

__all__ = [
    "json_text",
    "localized_label",
    "to_json_value",
    "to_money",
    "trim_text",
    "upper_trim",
    "date_key",
    "date_names",
    "date_parts",
    "days_between",
    "is_weekend",
    "minutes_between",
    "month_key",
    "to_instant",
]
