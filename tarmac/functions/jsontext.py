"""JSON columns.

JSON is parsed strictly with ``parse_json``: malformed text fails the job, and
an object that repeats a key keeps its last value (the session setting
``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._cols import col_of


def to_json_value(s: Column | str) -> Column:
    """Type JSON text as a variant; SQL NULL and the JSON literal ``null`` give NULL."""
    s = col_of(s)
    # Telling the literal by its text, without JSON's white space, leaves one parse a row instead of two.
    return F.when(F.btrim(s, F.lit(" \t\n\r")) != "null", F.parse_json(s))


def to_json_text(s: Column | str) -> Column:
    """Validate JSON text and re-render it compactly; JSON ``null`` gives SQL NULL."""
    return F.to_json(to_json_value(s))


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_text(j: Column | str, key: str) -> Column:
    """Text of a top-level field of a JSON object.

    NULL when the value is NULL, JSON ``null``, not an object, lacks the key,
    or holds ``null`` there.  Strings come back without quotes.
    """
    return F.variant_get(col_of(j), _path(key), "string")


def localized_label(s: Column | str, lang: str = "en") -> Column:
    """One language of a label that may be a JSON object of translations.

    If the text starts with ``{`` it must be JSON (else the job fails) and the
    result is its ``lang`` field, or NULL when that is missing.  Any other text,
    padded or quoted, passes through unchanged.
    """
    s = col_of(s)
    return F.when(F.substring(s, 1, 1) == "{", json_text(F.parse_json(s), lang)).otherwise(s)
