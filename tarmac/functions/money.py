"""Money."""

from __future__ import annotations

from pyspark.sql import Column

from tarmac.functions._cols import col_of


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round to cents, half away from zero, as ``decimal(precision, scale)``.

    With ANSI mode on (see :mod:`tarmac.session`) a value too large for the
    type fails the job rather than turning into NULL.
    """
    return col_of(c).cast(f"decimal({precision},{scale})")
