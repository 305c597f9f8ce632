"""Fingerprints of documents as Merkle trees over paragraphs and sections.

A fingerprint is text in three parts, separated by ``|``: the root; a digest for
each section of sixteen paragraphs; and for each paragraph the marks of its
pieces.  Equal roots mean equal texts.  Where roots differ, sections and then
paragraphs that differ show where the texts were edited, and the share of equal
marks says how alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.lines import split_lines

SECTION = 16
# Pieces end with a sentence, so that an edit leaves the pieces of later sentences as they are.
PIECE = r"[^.!?]{1,16}[.!?]*|[.!?]+"
MARK = 6


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text (null: of an empty one)."""
    paragraphs = split_lines(text)
    digests = F.transform(paragraphs, lambda p: F.md5(p.cast("binary")))
    starts = F.sequence(F.lit(0), F.floor((F.size(paragraphs) - 1) / SECTION).cast("int"))
    sections = F.transform(starts, lambda i: F.md5(F.array_join(F.slice(digests, i * SECTION + 1, SECTION), "").cast("binary")))
    mark = lambda piece: F.right(F.hex(F.xxhash64(piece)), F.lit(MARK))
    marks = F.transform(paragraphs, lambda p: F.array_join(F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), mark), ""))
    root = F.sha2(F.array_join(sections, "").cast("binary"), 256)
    return F.concat_ws("|", root, F.array_join(sections, ","), F.array_join(marks, ","))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal marks of two fingerprints, from 0 to 1; 1 for equal fingerprints."""
    a, b = F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b
    marks = lambda f: F.array_distinct(F.regexp_extract_all(F.substring_index(f, "|", -1), F.lit(f"[0-9A-F]{{{MARK}}}"), F.lit(0)))
    common = F.size(F.array_intersect(marks(a), marks(b)))
    return F.when(a == b, 1.0).otherwise(common / F.greatest(F.size(marks(a)), F.size(marks(b)), F.lit(1)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``a`` that ``b`` doesn't have.

    The trees are compared from the top: equal roots end the search, paragraphs of a
    section that both have aren't looked at, and only the rest is compared.  What
    follows an inserted or deleted paragraph is found again at its new place."""
    part = lambda f, n: F.split(F.substring_index(F.substring_index(f, "|", n), "|", -1), ",", -1)
    trees = F.struct(part(a, 2).alias("a_sections"), part(b, 2).alias("b_sections"), part(a, 3).alias("a_leaves"), part(b, 3).alias("b_leaves"))

    def changed(t: Column) -> Column:
        lost = lambda i: ~F.array_contains(t.b_sections, F.get(t.a_sections, F.floor(i / SECTION).cast("int"))) & ~F.array_contains(t.b_leaves, F.get(t.a_leaves, i))
        return F.filter(F.sequence(F.lit(0), F.size(t.a_leaves) - 1), lost)

    same = F.substring_index(a, "|", 1) == F.substring_index(b, "|", 1)
    return F.when(same, F.array().cast("array<int>")).otherwise(F.get(F.transform(F.array(trees), changed), F.lit(0)))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add to every row, as ``next_<column>``, values of the row with the next larger id; the last row's next is the first.

    Rows are dealt to blocks by id, so no task sorts the whole table.  The first
    row of every block is also sent to the block before, where it follows the
    last.  Rows with one id follow each other in the order of ``columns``.
    """
    spark = docs.sparkSession
    n_blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    quantiles = F.percentile_approx(key, [i / n_blocks for i in range(1, n_blocks)], 10 * n_blocks)
    bounds = sorted(set(docs.agg(quantiles).first()[0] or []))
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    # Binary search: the number of bounds up to the id.
    block = F.aggregate(
        F.lit(steps), F.lit(0), lambda at, step: at + F.when(F.get(F.lit(bounds), at + step - 1) <= key, step).otherwise(0)
    ) if bounds else F.lit(0)
    placed = docs.withColumn("_block", block)
    firsts = dict(placed.groupBy("_block").agg(F.min(key)).collect())
    filled = sorted(firsts)
    first_ids = F.lit([firsts.get(b, 0) for b in range(len(bounds) + 1)])
    before = F.lit([filled[filled.index(b) - 1] if b in firsts else 0 for b in range(len(bounds) + 1)])
    here = F.array(F.col("_block"))
    places = F.when(F.get(first_ids, F.col("_block")) == key, F.concat(here, F.array(F.get(before, F.col("_block"))))).otherwise(here)
    sent = placed.select(*docs.columns, F.posexplode(places).alias("_again", "_place"))
    order = "partition by _place order by _again, " + ", ".join(f"`{c}`" for c in dict.fromkeys([id_col, *columns]))
    following = [F.expr(f"lead(`{c}`) over ({order})").alias(f"next_{c}") for c in columns]
    return sent.select("*", *following).where("_again = 0").drop("_again", "_place")


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    In the edited copy, the last quarter of the characters is replaced by as
    many from the start of the next document.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness to the edited copy and to the next document.
    Null texts count as empty; repeated rows follow each other.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("fingerprint", fingerprint("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    pairs = with_next(rows, "doc_id", ["text", "fingerprint"]).select("doc_id", "fingerprint", "next_fingerprint", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"))
    return pairs.withColumn("edited_fingerprint", fingerprint("edited")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
