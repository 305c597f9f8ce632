"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results:
# * instants are rendered and bucketed into dates in UTC,
# * casts fail loudly (money overflow, bad timestamps) instead of giving NULL,
# * a JSON object that repeats a key keeps the last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for scale: runtime re-planning, skew splitting and partition
# coalescing. A join whose keys include a hot flight or a mass of NULL
# passenger ids is split by AQE instead of landing in one task.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join on (ticket_no, flight_id) may reuse a partitioning on ticket_no,
    # so legs, passes and tickets are shuffled once each for the fact build.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Every load writes whole layers: about 40 % smaller than with the default codec, in the same time.
    "spark.sql.parquet.compression.codec": "zstd",
    # Eight bytes instead of the twelve of Spark's older format, which are also slower to write and read.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    for key, value in {**REQUIRED_CONF, **SCALE_CONF}.items():
        spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``.  Only when that is unset and
    Spark runs in local mode does the library create a private folder, because
    a machine-local folder would not be visible to executors on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_generated(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tarmac-")
    sc.setCheckpointDir(folder)
    return folder


def _is_generated(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the setting.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
    except ValueError:
        return False
    return True


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the table that was written.

    What follows reads the files, so a lost executor costs no more than a reread,
    and a table used twice is computed once.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
