"""Find test items, verbatim or edited, inside training documents.

All short runs of words of the test items serve as seeds.  A stretch of a
document around a seed is aligned with the seed's items by Smith-Waterman, word
by word, so copies with changed, added or missing words are still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tarmac.llm.hash_filter import HashFilter
from tarmac.llm.tables import whole_rows
from tarmac.llm.words import ngrams, word_blocks
from tarmac.session import stored

MATCH, MISMATCH, GAP = 2, -1, -1


def find_leaks(
    docs: DataFrame, items: DataFrame, seed_words: int = 3, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The test items that occur in each document.

    Returns one row per document and item found: ``doc_id``; ``item_id``;
    ``score``, from ``least_score`` to 1, the share of the item's best possible
    alignment score that was reached (1: word for word); ``start_word`` and
    ``n_words``, where in the document it is; ``text_key``, a hash of the
    document's text that tells apart documents with one id.

    One run of ``seed_words`` words in common with an item is enough for an
    alignment, however common the run is: an edit may have left no other.  Words
    are split at white space, A-Z lower-cased.
    Null or empty texts hold nothing; an item of fewer than ``seed_words``
    words is never found.  Of repeated rows, one result remains.  Other columns
    are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    tests = stored(_item_words(items.select(F.col(item_col).alias("item_id"), F.col("text")), seed_words), "items")
    reach = tests.agg(F.max(F.size("item_words"))).first()[0] or 0
    seeds = stored(tests.select("item_id", F.explode("seeds").alias("seed")).distinct(), "seeds")

    passages = _passages(rows, HashFilter(seeds, "seed"), seed_words, reach + reach // 4)
    candidates = (
        passages.select("*", F.explode("seeds").alias("seed"))
        .join(seeds, "seed")
        .groupBy("doc_id", "text_key", "start_word", "item_id")
        .agg(F.any_value("words").alias("words"))
        .join(tests.select("item_id", "item_words"), "item_id")
    )
    best = F.max_by(F.struct("score", "start_word", "n_words"), F.struct("score", -F.col("start_word")))
    return (
        _aligned(candidates, least_score)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.score", "best.start_word", "best.n_words", "text_key")
    )


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that contain a test item; ``options`` are those of :func:`find_leaks`."""
    leaks = stored(find_leaks(docs, items, id_col=id_col, text_col=text_col, **options).select("doc_id", "text_key").distinct(), "leaks")
    rows = whole_rows(docs, id_col, text_col)
    return rows.join(leaks, rows.id.eqNullSafe(leaks.doc_id) & (rows.key == leaks.text_key), "left_anti").select("row.*")


def _item_words(items: DataFrame, size: int) -> DataFrame:
    """Word hashes and seeds of every item."""
    schema = StructType([items.schema["item_id"], StructField("item_words", ArrayType(LongType())), StructField("seeds", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                hashes = words.hashes()
                each = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
                lists = lambda arrays: pa.array([a.view(np.int64) for a in arrays], pa.list_(pa.int64()))
                ids = batch.column("item_id").slice(words.rows.start, len(each))
                yield pa.RecordBatch.from_arrays([ids, lists(each), lists([ngrams(a, size) for a in each])], schema.names)

    return items.mapInArrow(run, schema)


def _passages(rows: DataFrame, wanted: HashFilter, size: int, reach: int) -> DataFrame:
    """Stretches of documents within ``reach`` words of a seed, with the seeds in them."""
    longs = ArrayType(LongType())
    schema = StructType([rows.schema["doc_id"], rows.schema["text_key"], StructField("start_word", IntegerType()), StructField("words", longs), StructField("seeds", longs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                hashes = words.hashes()
                runs = ngrams(hashes, size)
                hits = wanted(runs)
                text = np.searchsorted(words.first, hits, "right") - 1
                inside = hits + size <= words.first[text + 1]
                hits, text = hits[inside], text[inside]
                # A new stretch starts with a new text, or where the next seed is out of reach.
                cuts = np.flatnonzero((np.diff(text, prepend=-1) > 0) | (np.diff(hits, prepend=-1) > reach))
                found: list[list] = [[], [], [], []]
                for a, b in zip(cuts, [*cuts[1:], len(hits)]):
                    first, last = words.first[text[a]], words.first[text[a] + 1]
                    start, stop = max(first, hits[a] - reach), min(last, hits[b - 1] + size + reach)
                    for column, value in zip(found, (words.rows.start + text[a], start - first, hashes[start:stop].view(np.int64), np.unique(runs[hits[a:b]]).view(np.int64))):
                        column.append(value)
                at = pa.array(found[0], pa.int64())
                lists = [pa.array(c, pa.list_(pa.int64())) for c in found[2:]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(found[1], pa.int32()), *lists], schema.names)

    return rows.mapInArrow(run, schema)


def dense_part(item: np.ndarray, words: np.ndarray, least_score: float) -> slice | None:
    """The part of ``words`` outside which no alignment can reach ``least_score``; None if there is none.

    An alignment of that score is at most so wide, as each word beside the item costs a
    point, and matches at least so many words.  A common phrase alone has too few."""
    width = min(len(words), int(len(item) * (3 - 2 * least_score)) + 1)
    count = np.concatenate([[0], np.cumsum(np.isin(words, item))])
    dense = np.flatnonzero(count[width:] - count[: len(count) - width] >= least_score * len(item))
    if not len(dense) or np.isin(item, words).sum() < least_score * len(item):
        return None
    return slice(int(dense[0]), int(dense[-1]) + width)


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best Smith-Waterman score of ``item`` within ``words``, and the stretch of ``words`` it covers."""
    best, stop = _best_end(item, words)
    _, length = _best_end(item[::-1], words[:stop][::-1])
    return best, stop - length, stop


def _best_end(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    row = np.zeros(len(words) + 1, np.int64)
    slope = np.arange(len(words) + 1) * -GAP
    best, end = 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(words == word, MATCH, MISMATCH), row[1:] + GAP)
        # Gaps along the row: the best earlier cell, less a gap for each step from it.
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + slope) - slope, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _aligned(candidates: DataFrame, least_score: float) -> DataFrame:
    """Alignment of every candidate stretch with its item, where the score suffices."""
    keep = ["doc_id", "text_key", "item_id"]
    schema = StructType([*(candidates.schema[c] for c in keep), StructField("score", DoubleType()), StructField("start_word", IntegerType()), StructField("n_words", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                item, words = (np.asarray(batch.column(c)[i].values) for c in ("item_words", "words"))
                if not (part := dense_part(item, words, least_score)):
                    continue
                score, start, stop = align(item, words[part])
                if score >= least_score * MATCH * len(item):
                    found.append((i, score / (MATCH * len(item)), batch.column("start_word")[i].as_py() + part.start + start, stop - start))
            at, *columns = zip(*found) if found else [()] * 4
            rest = [batch.column(c).take(pa.array(at, pa.int64())) for c in keep]
            yield pa.RecordBatch.from_arrays([*rest, *(pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.int32(), pa.int32())))], schema.names)

    return candidates.mapInArrow(run, schema)
