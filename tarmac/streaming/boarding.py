"""Who boarded, from streams of ticket legs and boarding passes.

Both streams carry ``arrived_at`` and arrive in its order.  A leg waits for its
pass until ``WAIT`` after the flight's departure.  Then it is reported as not
boarded and forgotten, so what waits are the legs and passes of a few days, however
long the streams run.  It is a table, so a batch may bring years of rows without
their having to fit in memory.  Passes that come later are counted, never matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.session import stored
from tarmac.sources.warehouse import Warehouse

LAYER = "boarding"
WAIT = "2 days"
LEG = "ticket_no string, flight_id bigint, arrived_at timestamp"
PAIR = ["ticket_no", "flight_id"]


def match_boardings(spark: SparkSession, legs_path: str, passes_path: str, flights: DataFrame, wh: Warehouse, checkpoint: str) -> list[StreamingQuery]:
    """Take in the files that have arrived since the last call and publish what follows from them.

    ``flights`` has each ``flight_id`` once with its ``departure``; rows of other
    flights are ignored.  Tables of the layer ``boarding``:

    * ``outcomes``: a leg with ``boarded`` true once its pass is there, or false once none can come in time;
    * ``legs``: every leg; ``late_passes``: passes that came too late;
    * ``waiting``: legs without a pass, and passes whose leg may still come; ``progress``: how far each stream has come.

    Repeated rows are repeated in these tables; :func:`boarding_report` counts legs once.
    Batches are published by one commit each, and a replayed batch isn't added again.
    """

    def read(path: str, is_pass: bool) -> DataFrame:
        return spark.readStream.schema(LEG).parquet(path).withColumn("is_pass", F.lit(is_pass))

    def publish(batch: DataFrame, batch_id: int) -> None:
        until = F.col("departure") + F.expr(f"INTERVAL {WAIT}")
        rows = batch.join(flights, "flight_id").select(*PAIR, "is_pass", "arrived_at", until.alias("until"))
        rows = stored(rows.withColumn("late", F.col("is_pass") & (F.col("arrived_at") > F.col("until"))), "arrivals")

        latest = [F.max(F.when(F.col("is_pass") == kind, F.col("arrived_at"))).alias(name) for name, kind in (("legs", False), ("passes", True))]
        progress = rows.agg(*latest)
        if wh.exists(LAYER, "progress"):
            progress = progress.unionByName(wh.read(LAYER, "progress")).agg(F.max("legs").alias("legs"), F.max("passes").alias("passes"))
        progress = stored(progress, "progress")
        # Nothing is over before both streams have passed its time.
        over = F.coalesce((F.col("until") < F.col("legs")) & (F.col("until") < F.col("passes")), F.lit(False))

        open_rows = rows.where("not late").select(*PAIR, "until", "is_pass")
        if wh.exists(LAYER, "waiting"):
            open_rows = open_rows.unionByName(wh.read(LAYER, "waiting"))
        pairs = open_rows.groupBy(*PAIR).agg(F.max("until").alias("until"), F.bool_or("is_pass").alias("boarded"), F.bool_or(~F.col("is_pass")).alias("has_leg"))
        pairs = stored(pairs.join(F.broadcast(progress)).withColumn("over", over).drop("legs", "passes"), "pairs")  # progress is one row
        wh.append(
            {
                (LAYER, "outcomes"): pairs.where("has_leg and (boarded or over)").select(*PAIR, "boarded"),
                (LAYER, "legs"): rows.where("not is_pass").select(*PAIR),
                (LAYER, "late_passes"): rows.where("late").select(*PAIR),
            },
            checkpoint,
            batch_id,
            replaced={
                (LAYER, "waiting"): pairs.where("not over").select(*PAIR, "until", F.col("boarded").alias("is_pass")),
                (LAYER, "progress"): progress,
            },
        )

    arrivals = read(legs_path, False).unionByName(read(passes_path, True))
    return [arrivals.writeStream.foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/arrivals").trigger(availableNow=True).start()]


def boarding_report(wh: Warehouse) -> DataFrame:
    """Per flight with legs: its ``legs``, those ``boarded`` so far and the others, and ``late_passes``."""
    boarded = wh.read(LAYER, "outcomes").where("boarded").select(*PAIR, F.lit(1).alias("boarded")).distinct()
    legs = wh.read(LAYER, "legs").distinct().join(boarded, PAIR, "left")
    counts = legs.groupBy("flight_id").agg(F.count("*").alias("legs"), F.count("boarded").alias("boarded"))
    late = wh.read(LAYER, "late_passes").groupBy("flight_id").agg(F.count("*").alias("late_passes"))
    return counts.join(late, "flight_id", "left").select(
        "flight_id", "legs", "boarded", (F.col("legs") - F.col("boarded")).alias("not_boarded"), F.coalesce("late_passes", F.lit(0)).alias("late_passes")
    )
