"""Near-duplicate documents: MinHash candidates, confirmed on the full shingle sets.

Documents with the same shingle set form one class, so a text copied a million
times is compared once.  Classes that agree in a band of hash minima meet in a
bucket.  Two passes then find the links without writing out all pairs of a
bucket:

1. each class is compared with the bucket's pivots, which joins most copies of
   a text into one component;
2. only classes of one bucket that are still in different components are
   compared with each other, after a test of bit signatures that never rejects
   a true link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tarmac.llm.tables import whole_rows
from tarmac.llm.words import mix, shingle_sets, word_blocks
from tarmac.operators.components import connected_components
from tarmac.session import stored

SIGNATURE_WORDS = 32  # 64-bit words of a parity signature
PIVOTS = 2

Sets = list[np.ndarray]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 30,
    band_rows: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % alike.

    Returns one row per input row: ``id_col``; ``n_shingles``, the size of its
    set; ``component_id``, the smallest id that links reach from it; ``kept``,
    true where that is its own id; ``class_id``, equal for equal sets; and
    ``text_key``, a hash of the text.

    Words are split at ASCII white space, A-Z lower-cased.  A text of fewer
    than ``shingle_words`` words has one shingle, all its words.  Null, empty
    and blank texts have no shingles and no links: each is its own component.
    Repeated rows are copies of each other.  Rows with a null id take part in
    links but name no component; one that is linked with no other id has a null
    ``component_id`` and is not ``kept``.  Other columns of ``docs`` are not read.

    With the default bands, a pair at 80 % is missed with a probability below
    0.001 %; higher similarities are missed less often still.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    signed = stored(_signed(rows, shingle_words, bands, band_rows), "signatures")
    classes = stored(
        signed.where("class_id is not null")
        .groupBy("class_id")
        .agg(F.min("id").alias("first_id"), F.min(F.struct("id", "text_key")).alias("row"), F.any_value("bands").alias("bands"), F.any_value("n").alias("n")),
        "classes",
    )
    members = _members(classes)
    sets = stored(_sets(rows, members.select("class_id").distinct().join(classes.select("class_id", "row"), "class_id"), shingle_words), "sets")

    pairs = members.select(F.explode("pivots").alias("a"), F.col("class_id").alias("b")).where("a <> b").distinct()
    near = connected_components(_confirmed(pairs, sets, percent))
    far = connected_components(_confirmed(_apart(members, near, sets, percent), sets, percent, near))

    joined = (
        classes.join(near, classes.class_id == near.node, "left")
        .select("class_id", "first_id", F.coalesce("component", "class_id").alias("part"))
        .join(far, F.col("part") == far.node, "left")
        .select("class_id", "first_id", F.coalesce("component", "part").alias("part"))
    )
    joined = stored(joined, "parts")
    firsts = stored(joined.groupBy("part").agg(F.min("first_id").alias("component_id")), "firsts")
    named = stored(joined.join(firsts, "part").select("class_id", "component_id"), "components")
    columns = ["id", "n", "class_id", "text_key"]
    with_class = signed.where("class_id is not null").select(columns).join(named, "class_id")
    alone = signed.where("class_id is null").select(*columns, F.col("id").alias("component_id"))
    return with_class.select(alone.columns).unionByName(alone).select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
        "class_id",
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Documents without an id stay unless their group has one with an id.
    ``options`` are those of :func:`near_duplicates`.
    """
    groups = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    keep = groups.where("kept or component_id is null").select(F.col(id_col).alias("keep_id"), "text_key")
    rows = whole_rows(docs, id_col, text_col)
    kept = rows.join(keep, rows.id.eqNullSafe(keep.keep_id) & (rows.key == keep.text_key), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*")


def _per_block(make: Callable[[Sets], list[pa.Array]], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Append the columns that ``make`` derives from the shingle sets to all columns but the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [(n, batch.column(n)) for n in batch.schema.names if n != "text"]
            for words in word_blocks(batch.column("text")):
                at = words.rows
                columns = [(n, c.slice(at.start, at.stop - at.start)) for n, c in rest]
                columns += make(list(shingle_sets(words, size)))
                yield pa.RecordBatch.from_arrays([c for _, c in columns], [n for n, _ in columns])

    return run


def _flat(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])


def _lists(values: np.ndarray, offsets: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)), mask=None if present is None else pa.array(~present))


def _digests(sets: Sets) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(s.data) if len(s) else None for s in sets], pa.binary())


def _signed(rows: DataFrame, size: int, bands: int, band_rows: int) -> DataFrame:
    """Set size, class and band keys of every row."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**31, bands * band_rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, bands * band_rows, dtype=np.uint32)

    def make(sets: Sets) -> list[tuple[str, pa.Array]]:
        values, offsets = _flat(sets)
        full = np.diff(offsets) > 0
        keys = np.zeros((int(full.sum()), bands), np.uint64)
        if len(keys):
            x, starts = (values >> np.uint64(32)).astype(np.uint32), offsets[:-1][full]
            for i, (a, b) in enumerate(zip(factors, shifts)):
                minima = np.minimum.reduceat(x * a + b, starts)
                keys[:, i // band_rows] = mix(keys[:, i // band_rows] + minima + np.uint64(i + 1))
        return [
            ("n", pa.array(np.diff(offsets), pa.int64())),
            ("class_id", _digests(sets)),
            ("bands", _lists(keys.reshape(-1), np.concatenate([[0], np.cumsum(full * bands)]))),
        ]

    id_field, _, key_field = rows.schema.fields
    schema = StructType([id_field, key_field, StructField("n", LongType()), StructField("class_id", BinaryType()), StructField("bands", ArrayType(LongType()))])
    return rows.mapInArrow(_per_block(make, size), schema)


def _members(classes: DataFrame) -> DataFrame:
    """The classes of every bucket that holds two or more, with the bucket's pivots.

    Pivots are the first classes in a few random orders that hold for all
    buckets, so neighbours that share many buckets have few pivots in all.
    """
    buckets = classes.select(F.posexplode("bands").alias("band", "key"), "class_id", "n")
    orders = [F.min(F.struct(F.xxhash64(F.lit(i), "class_id"), "class_id"))["class_id"] for i in range(PIVOTS)]
    crowded = buckets.groupBy("band", "key").agg(F.count("*").alias("size"), F.array_distinct(F.array(*orders)).alias("pivots")).where("size > 1").drop("size")
    return stored(buckets.join(stored(crowded, "buckets"), ["band", "key"]), "members")


def _sets(rows: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Shingle set and parity signature of each wanted class, from one row that has it.

    A parity signature is a bit array in which every shingle flips the bit it
    hashes to.  Two signatures differ in at most as many bits as the sets differ
    in shingles, so a pair that differs in too many bits can't be a link.
    """

    def make(sets: Sets) -> list[tuple[str, pa.Array]]:
        values, offsets = _flat(sets)
        n_bits = SIGNATURE_WORDS * 64
        row = np.repeat(np.arange(len(sets)), np.diff(offsets))
        flips = np.bincount(row * n_bits + (values % np.uint64(n_bits)).astype(np.int64), minlength=len(sets) * n_bits) & 1
        bits = np.packbits(flips.astype(np.uint8)).view(np.uint64)
        return [("set_class", _digests(sets)), ("shingles", _lists(values, offsets)), ("bits", _lists(bits, np.arange(len(sets) + 1) * SIGNATURE_WORDS))]

    wanted = wanted.select("class_id", F.col("row.id").alias("want_id"), F.col("row.text_key").alias("want_key"))
    found = rows.join(wanted, rows.id.eqNullSafe(wanted.want_id) & (rows.text_key == wanted.want_key)).select("class_id", "text")
    schema = StructType([*found.schema.fields[:1], StructField("set_class", BinaryType()), StructField("shingles", ArrayType(LongType())), StructField("bits", ArrayType(LongType()))])
    return found.mapInArrow(_per_block(make, size), schema).where("class_id = set_class").dropDuplicates(["class_id"]).drop("set_class")


def _may_link(size_a: Column, size_b: Column, differing: Column, percent: int) -> Column:
    """Whether sets of these sizes that differ in ``differing`` shingles or more can be alike enough."""
    return differing * (100 + percent) <= (size_a + size_b) * (100 - percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, parts: DataFrame | None = None) -> DataFrame:
    """The pairs whose full sets are alike enough, as links between their components if ``parts`` has them."""
    a = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = pairs.join(a, "a").join(b, "b").where(common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent)
    return links.select("a", "b") if parts is None else links.select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))


def _apart(members: DataFrame, near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that are in different components and whose signatures allow a link."""
    bits = [F.col("bits")[i].alias(f"s{i}") for i in range(SIGNATURE_WORDS)]
    parts = stored(
        sets.join(near, sets.class_id == near.node, "left").select("class_id", F.coalesce("component", "class_id").alias("part"), *bits), "parts"
    )
    placed = stored(members.drop("pivots").join(parts, "class_id"), "placed")
    open_buckets = stored(placed.groupBy("band", "key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("band", "key"), "open")
    placed = stored(placed.join(open_buckets, ["band", "key"], "left_semi"), "placed")
    a, b = placed.alias("a"), placed.alias("b")
    differing = sum((F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(SIGNATURE_WORDS)), F.lit(0))
    near_enough = _may_link(F.col("a.n"), F.col("b.n"), differing, percent) & _may_link(F.col("a.n"), F.col("b.n"), F.abs(F.col("a.n") - F.col("b.n")), percent)
    same_bucket = (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
    pairs = a.join(b, same_bucket & (F.col("a.class_id") < F.col("b.class_id")) & (F.col("a.part") != F.col("b.part")) & near_enough)
    return pairs.select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b"), F.col("a.part").alias("part_a"), F.col("b.part").alias("part_b")).distinct()
