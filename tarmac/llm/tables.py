"""Tables that the corpus operators read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_rows(docs: DataFrame, id_col: str, text_col: str, keep_text: bool = False) -> DataFrame:
    """``docs`` as one column ``row``, next to ``id`` and ``key``, a hash of the text, or the ``text`` itself.

    Steps that join or add columns can't clash with any that the documents have.
    """
    text = F.col(text_col).alias("text") if keep_text else F.xxhash64(text_col).alias("key")
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text)
