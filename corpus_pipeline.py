"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import jobs
from tarmac.llm.tables import read_table
from tarmac.session import stored

STAGES = [
    ("toxicity", jobs.reject_toxic),
    ("near duplicates", jobs.keep_one_of_each),
    ("benchmark decontamination", jobs.reject_leaks),
    ("source mix", jobs.mix),
    ("token ids", jobs.to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
