"""Token ids of a corpus, packed into as few bits an id as the vocabulary allows.

The store is a Parquet table of blocks, written in ascending order of document
id.  A row holds the ids of some whole documents as one packed binary, with each
document's position in it, so a reader unpacks any range of ids with numpy and
finds a document from the smallest and largest id of each file and row.  Spark's
writer commits it, so lost tasks run again and leave no half-written files.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

BLOCK_TOKENS = 1 << 18
CACHED_WORDS = 700_000
_SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-į]+)([!-&(-/:;=-@\[-`{-~]*)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive ``bits``-bit numbers, lowest bit first, in whole 64-bit words."""
    at = np.arange(len(ids), dtype=np.uint64) * np.uint64(bits)
    word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    out = np.zeros((len(ids) * bits + 63) // 64 + 1, np.uint64)
    if len(ids):
        ids = ids.astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(ids << shift, first)
        over = np.flatnonzero(shift + np.uint64(bits) > 64)
        out[word[over] + 1] |= ids[over] >> (np.uint64(64) - shift[over])
    return out.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, as unsigned 32-bit integers."""
    words = np.frombuffer(packed, "<u8")
    at = np.arange(start, stop, dtype=np.uint64) * np.uint64(bits)
    word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    value = (words[word] >> shift) | ((words[word + 1] << (np.uint64(63) - shift)) << np.uint64(1))
    return (value & np.uint64((1 << bits) - 1)).astype("<u4")


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, by_word: bool) -> Callable[[list[bytes]], Iterator[bytes]]:
    """A function from texts to their ids as little-endian 32-bit integers.

    It is kept for the next tasks of the same Python worker, with the words it knows."""
    model = Tokenizer.from_str(tokenizer)
    as_bytes = lambda ids: array("I", ids).tobytes()
    plain = lambda texts: [as_bytes(e.ids) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    if not by_word:
        return lambda texts: plain([t.decode() for t in texts])
    bpe = model.model
    codes = np.arange(model.get_vocab_size(with_added_tokens=True), dtype="<u4").tobytes()
    spelled = {ord(c): model.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x130)) if c.isalpha()}

    class Known(dict):
        """Ids of words and of the punctuation after them, learnt when first asked for."""

        def __missing__(self, word: bytes) -> bytes:
            # Letters, then punctuation: two pieces that the tokenizer's model encodes as they are, at a quarter of the cost.
            if word.isalpha():
                letters, rest = word.decode(), b""
            elif simple := _SIMPLE_WORD.fullmatch(text := word.decode()):
                letters, rest = simple[1], simple[2].encode()
            else:
                letters, rest = "", None
            if letters:
                letters = letters.lower()
                pieces = bpe.tokenize(letters if letters.isascii() else letters.translate(spelled))
                ids = b"".join([codes[4 * p.id : 4 * p.id + 4] for p in pieces]) + (marks[rest] if rest else b"")
            else:
                ids = plain([text])[0]
            self[word] = ids
            return ids

    class Marks(dict):
        def __missing__(self, mark: bytes) -> bytes:
            self[mark] = ids = plain([mark.decode()])[0]
            return ids

    known, marks = Known(), Marks()

    def encode(texts: list[bytes]) -> Iterator[bytes]:
        if len(known) > CACHED_WORDS:
            known.clear()
        for text in texts:
            yield b"".join(map(known.__getitem__, text.split()))

    return encode


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every whole text and write the ids to a new store at ``path``.

    ``tokenizer`` is the text of a ``tokenizers`` JSON file; it is sent to the
    tasks, so only the caller needs the file.  ``end_id`` is appended to every
    document; a null or empty text has only that id.  Set ``by_word`` for a
    tokenizer that ignores case, drops white space and cuts words where letters
    end: its words don't influence each other, so each is encoded once.  Repeated rows are written each time, next to
    each other; a null id comes first.  Other columns are not read.
    """
    bits = max(Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    schema = StructType(
        [
            StructField("part", IntegerType()),
            StructField("start", LongType()),
            StructField("bits", IntegerType()),
            StructField("first_id", id_type),
            StructField("last_id", id_type),
            StructField("ids", ArrayType(id_type)),
            StructField("ends", ArrayType(LongType())),
            StructField("packed", BinaryType()),
        ]
    )
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = _encoder(tokenizer, by_word), TaskContext.get().partitionId(), 0
        ids, parts, size = [], [], 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(p) // 4 for p in parts])
            packed = pack(np.frombuffer(b"".join(parts), "<u4"), bits)
            doc_ids = pa.array(ids, id_arrow)
            row = [[part], [start], [bits], doc_ids[:1], doc_ids[-1:], pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), doc_ids), [ends.tolist()], [packed]]
            types = [pa.int32(), pa.int64(), pa.int32(), id_arrow, id_arrow, None, pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(row, types)], schema.names)

        for batch in batches:
            id_arrow = batch.column("id").type
            texts = batch.column("text").cast(pa.binary())
            for at in range(0, len(texts), 256):
                found = encode([t or b"" for t in texts[at : at + 256].to_pylist()])
                for doc_id, tokens in zip(batch.column("id")[at : at + 256].to_pylist(), found):
                    ids.append(doc_id)
                    parts.append(tokens + end)
                    size += len(tokens) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield close()
                        start += size
                        ids, parts, size = [], [], 0
        if ids:
            yield close()

    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(blocks, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a store: ``doc_id``; ``start``, the number of ids before it;
    ``n_tokens``; ``ids_crc32``, the checksum of its ids as little-endian unsigned
    32-bit integers; and the ids themselves, unless ``with_ids`` is false."""
    blocks = spark.read.parquet(path)
    id_field = blocks.schema["first_id"]
    schema = StructType([StructField("part", IntegerType()), StructField("doc_id", id_field.dataType), *(StructField(n, LongType()) for n in ("start", "n_tokens", "ids_crc32"))])
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, bits, doc_ids, ends, packed = (batch.column(n)[i] for n in ("part", "start", "bits", "ids", "ends", "packed"))
                ends = np.array(ends.as_py())
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack(packed.as_py(), bits.as_py(), 0, int(ends[-1]))
                sums = [zlib.crc32(ids[a:b].data) for a, b in zip(starts, ends)]
                columns = [pa.array([part.as_py()] * len(ends), pa.int32()), doc_ids.values, *(pa.array(c, pa.int64()) for c in (starts + start.as_py(), ends - starts, sums))]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    # One row for each file that the writer's tasks made.
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    found = blocks.select("part", "start", "bits", "ids", "ends", "packed").mapInArrow(documents, schema)
    return found.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")
