"""Keyed writes, surrogate keys, lookups and data checks."""

from tarmac.operators.checks import (
    DuplicateKeyError,
    key_violations,
    null_counts,
    raise_on_duplicates,
    repeated_rows,
    unique_key_check,
)
from tarmac.operators.components import connected_components
from tarmac.operators.keys import (
    audit_stamp,
    insert_if_absent,
    surrogate_keys,
    upsert_scd1,
)
from tarmac.operators.lookup import bounded_broadcast, lookup_key

__all__ = [
    "key_violations",
    "null_counts",
    "raise_on_duplicates",
    "repeated_rows",
    "unique_key_check",
    "DuplicateKeyError",
    "connected_components",
    "audit_stamp",
    "insert_if_absent",
    "surrogate_keys",
    "upsert_scd1",
    "bounded_broadcast",
    "lookup_key",
]
