"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._cols import col_of


def trim_text(s: Column | str) -> Column:
    """Remove leading and trailing space characters (tabs and other white space stay)."""
    return F.trim(col_of(s))


def upper_trim(s: Column | str) -> Column:
    """Trim spaces, then upper-case with Unicode default rules (accents and Cyrillic too)."""
    return F.upper(F.trim(col_of(s)))
