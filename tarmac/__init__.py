"""tarmac: load a dimensional warehouse with Spark DataFrames.

The library copies source tables into a raw layer, cleans them into a staging
layer, and builds a star schema (a generated calendar, type 1 dimensions with
stable surrogate keys, and a fact table resolved by key lookups).  Every step
is a DataFrame function; reading and publishing tables happens at the edges,
in :mod:`tarmac.sources`.

Sub-packages:

* ``functions``  column expressions (text, time, money, JSON, calendar)
* ``sources``    source scans, declared schemas, the warehouse store, raw ingest
* ``operators``  keyed writes, surrogate keys, lookups and data checks
* ``plans``      the airline bookings mart: staging, dimensions, fact, reports
* ``streaming``  incremental versions of the raw, staging and fact loads
"""

from tarmac.session import configure, shared_dir

__all__ = ["configure", "shared_dir"]
