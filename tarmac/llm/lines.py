"""Drop lines that many documents share: menus, notices, licence texts.

Lines travel as hashes, never as text.  They are partitioned by ranges of hash and
document and sorted by position, so the first place of a line in each document is
read off the sorted rows, and a very common line still spreads over tasks.  The
outcome is a compressed bitmap for each document that loses lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.session import stored

BLANKS = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column | str) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_lines(text: Column | str) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines to keep, for every document that has a line found in ``min_documents`` documents or more.

    Lines are alike if they are equal without the blanks around them and with
    A-Z lower-cased; lines of fewer than ``min_chars`` characters are never
    dropped.  All places of a common line go; with ``keep_first``, the first one
    in the document with the smallest id stays.  Returns ``doc_id``; ``text_key``,
    a hash of the text that tells apart documents with one id; ``n_lines``;
    ``n_dropped``; and ``keep``, the bitmap of kept lines as runs of ``start``
    and ``length``.  Documents that keep all lines have no row.  Repeated rows
    count as one document.  Other columns are not read.
    """
    keys = F.transform(split_lines(text_col), lambda line: F.btrim(lower_ascii(line), F.lit(BLANKS)))
    hashes = F.transform(keys, lambda k: F.when(F.length(k) >= max(min_chars, 1), F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))))
    lines = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), hashes.alias("hashes"))
    lines = lines.select("doc_id", "text_key", F.size("hashes").alias("n_lines"), F.posexplode("hashes").alias("line", "hash")).where("hash is not null")
    lines = stored(lines.select("hash.*", "doc_id", "text_key", "line", "n_lines"), "lines")

    # The range partitioning keeps a line's places in one document together, so the window needs no shuffle of its own.
    document = ["a", "b", "doc_id", "text_key"]
    in_order = lines.select(*document, "line").repartitionByRange(*document)
    firsts = in_order.withColumn("place", F.row_number().over(Window.partitionBy(*document).orderBy("line"))).where("place = 1")
    first = [F.min(F.struct("doc_id", "text_key", "line")).alias("first")] if keep_first else []
    common = firsts.groupBy("a", "b").agg(F.count("*").alias("documents"), *first).where(F.col("documents") >= min_documents).drop("documents")
    dropped = lines.join(stored(common, "common"), ["a", "b"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "text_key", "line").eqNullSafe(F.col("first")))
    dropped = dropped.groupBy("doc_id", "text_key").agg(F.any_value("n_lines").alias("n_lines"), F.array_sort(F.collect_set("line")).alias("dropped"))
    edges = F.concat(F.array(F.lit(-1)), "dropped", F.array("n_lines"))
    gaps = F.zip_with(edges, F.slice(edges, F.lit(2), F.size("dropped") + 1), lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))
    return dropped.select("doc_id", "text_key", "n_lines", F.size("dropped").alias("n_dropped"), F.filter(gaps, lambda run: run.length > 0).alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.xxhash64(text_col).alias("key"))
    marks = bitmaps.select(F.col("doc_id").alias("of"), "text_key", "n_dropped", "keep")
    lines = split_lines("text")
    kept = F.array_join(F.flatten(F.transform("keep", lambda run: F.slice(lines, run.start + 1, run.length))), "\n")
    return rows.join(marks, rows.doc_id.eqNullSafe(marks.of) & (rows.key == marks.text_key), "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(kept).alias("text"),
    )
