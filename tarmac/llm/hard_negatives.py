"""Hard negatives for contrastive training: rows of another label that score just below a positive.

A threshold join of anchors with all rows, by inner product.  Every batch of rows
becomes an inverted index, one list of values per dimension, the strongest first.
The index starts with the dimensions that a high threshold needs, as the norm of
the other values bounds what they could add.  Partial scores are accumulated over
the index, pairs are pruned by their remaining norms, and only the rest is scored
in full.  While the windows of an anchor aren't filled its threshold is lowered, and
the index grows by the dimensions that this takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.session import stored

ANCHORS_PER_BLOCK = 1 << 16  # held in memory by each task
ANCHORS_AT_ONCE = 256
ROW_GROUPS = 16  # tasks that share the rows of a block of anchors
STEPS = 3  # thresholds tried above the lowest one that counts
NOTHING = np.iinfo(np.int64).min


class Index:
    """A batch of rows by dimension, the strongest first, with the norms of what remains from each on."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.labels, self.ids = vectors, labels, ids
        self.order = np.argsort(-np.square(vectors.astype(float)).sum(axis=0), kind="stable")
        self.lists = vectors.T[self.order].astype(float)
        self.left = _norms_left(self.lists)


class Anchors:
    """Some anchors, their windows of scores, and the best rows found for each window so far."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, window_anchor: np.ndarray, low: np.ndarray, high: np.ndarray, size: int) -> None:
        self.vectors, self.labels, self.ids = vectors, labels, ids
        self.anchor, self.low, self.high = window_anchor, low, high
        self.first = np.searchsorted(window_anchor, np.arange(len(vectors) + 1))
        self.scores = np.full((len(low), size), NOTHING)
        self.rows = np.zeros((len(low), size), np.int64)

    def needed(self) -> np.ndarray:
        """Per anchor, the lowest score that can still enter one of its windows."""
        return np.minimum.reduceat(np.maximum(self.low, self.scores[:, -1]), self.first[:-1])

    def offer(self, anchor: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Take scored pairs into the windows of their anchors: the best by score, then by id."""
        count = self.first[anchor + 1] - self.first[anchor]
        pair = np.repeat(np.arange(len(anchor)), count)
        window = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + self.first[anchor][pair]
        fits = (score[pair] >= np.maximum(self.low, self.scores[:, -1])[window]) & (score[pair] <= self.high[window])
        window, pair = window[fits], pair[fits]
        if not len(window):
            return
        touched = np.unique(window)
        size = self.scores.shape[1]
        windows = np.concatenate([np.repeat(touched, size), window])
        scores = np.concatenate([self.scores[touched].ravel(), score[pair]])
        rows = np.concatenate([self.rows[touched].ravel(), row[pair]])
        order = np.lexsort((rows, ~scores, windows))  # ~x falls as x grows and can't overflow
        windows = windows[order]
        rank = np.arange(len(windows)) - np.searchsorted(windows, windows)
        best = order[rank < size]
        self.scores[touched] = scores[best].reshape(-1, size)
        self.rows[touched] = rows[best].reshape(-1, size)

    def join(self, rows: Index, same_label: bool) -> None:
        """Fill the windows from a batch of rows, those with the anchor's label or those with another."""
        index, asked = rows.lists, self.vectors[:, rows.order].astype(float)
        asked_left = _norms_left(asked.T)
        top = asked_left[0] * rows.left[0].max()
        slack = 1e-9 * top + 1e-3
        exact = top.max() < 2.0**52
        open_pairs = ((self.labels[:, None] == rows.labels) == same_label) & (self.ids[:, None] != rows.ids)
        partial, indexed = np.zeros(open_pairs.shape), 0
        filled = (self.scores[:, -1] != NOTHING).all()
        for step in range(0 if filled else STEPS, -1, -1):
            needed = np.clip(self.needed().astype(float), -top - 1, top + 1)
            threshold = needed + (top - needed) * (step / (STEPS + 1)) ** 2
            open_anchors = needed <= top
            if not open_anchors.any():
                return
            # A dimension belongs into the index if what is left from there on could reach a threshold.
            reach = (asked_left * rows.left.max(axis=1)[:, None] + slack >= threshold)[:, open_anchors].any(axis=1)
            wanted = min(len(index), int(reach.sum()))
            if wanted > indexed:
                partial += asked[:, indexed:wanted] @ index[indexed:wanted]
                indexed = wanted
            bound = partial + asked_left[indexed][:, None] * rows.left[indexed] + slack[:, None]
            anchor, row = np.nonzero(open_pairs & (bound >= threshold[:, None]))
            open_pairs[anchor, row] = False
            for at in range(0, len(anchor), 1 << 16):
                a, r = anchor[at : at + (1 << 16)], row[at : at + (1 << 16)]
                if exact:
                    score = (partial[a, r] + np.einsum("ij,ji->i", asked[a, indexed:], index[indexed:, r])).astype(np.int64)
                else:
                    score = np.einsum("ij,ij->i", self.vectors[a], rows.vectors[r])
                self.offer(a, rows.ids[r], score)


def _norms_left(values: np.ndarray) -> np.ndarray:
    """Per column, the norm of the values from each row on, and a last row of zeros."""
    left = np.sqrt(np.cumsum(np.square(values)[::-1], axis=0)[::-1])
    return np.vstack([left, np.zeros(values.shape[1])])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix of ``width`` columns; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(rows: DataFrame, anchors: DataFrame, n_blocks: int, width: int, same_label: bool, size: int, window: tuple[int, int]) -> DataFrame:
    """The best ``size`` rows for each window of each anchor, found apart in every group of rows.

    ``anchors`` has an array ``positives`` (``place``, ``score``, ``id``): each makes a window
    of ``window`` percent of its score.  Null makes one window of all scores.
    """
    columns = ["kind", "id", "label", "vector", "positives"]
    spread = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    anchor_cells = F.transform(spread(ROW_GROUPS), lambda group: (place(n_blocks) * ROW_GROUPS + group).cast("int"))
    row_cells = F.transform(spread(n_blocks), lambda block: (block * ROW_GROUPS + place(ROW_GROUPS)).cast("int"))
    grid = anchors.withColumn("kind", F.lit(0)).select(F.explode(anchor_cells).alias("cell"), *columns)
    rows = rows.withColumns({"kind": F.lit(1), "positives": F.lit(None)})
    grid = grid.unionByName(rows.select(F.explode(row_cells).alias("cell"), *columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, parts = [], None
        for batch in batches:
            n_anchors = int((batch.column("kind").to_numpy(zero_copy_only=False) == 0).sum())  # anchors come first
            if n_anchors:
                waiting.append(batch.slice(0, n_anchors))
            if not waiting or n_anchors == len(batch):
                continue
            if parts is None:
                table = pa.Table.from_batches(waiting).combine_chunks()
                parts = [_anchors(table.slice(at, ANCHORS_AT_ONCE), width, size, window) for at in range(0, len(table), ANCHORS_AT_ONCE)]
            batch = batch.slice(n_anchors)
            labels, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "id"))
            index = Index(_matrix(batch.column("vector"), width), labels, ids)
            for anchors, _ in parts:
                anchors.join(index, same_label)
        for anchors, positives in parts or []:
            window_at, place = np.nonzero(anchors.scores != NOTHING)
            found = [anchors.ids[anchors.anchor[window_at]], *(p[window_at] for p in positives), anchors.rows[window_at, place], anchors.scores[window_at, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    names = ["anchor_id", "place", "positive_score", "positive_id", "id", "score"]
    cells = grid.repartitionById(n_blocks * ROW_GROUPS, F.col("cell")).sortWithinPartitions("kind")
    return cells.drop("cell").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _anchors(table: pa.Table, width: int, size: int, percent: tuple[int, int]) -> tuple[Anchors, list[np.ndarray]]:
    """A few anchors with their windows, and place, score and id of the positive of each window."""
    vectors, positives = (table.column(c).combine_chunks() for c in ("vector", "positives"))
    labels, ids = (table.column(c).to_numpy() for c in ("label", "id"))
    counts = pc.fill_null(positives.value_lengths(), 1).to_numpy(zero_copy_only=False)
    if positives.null_count:
        of = [np.zeros(len(table), np.int64)] * 3
        low, high = np.full(len(table), NOTHING + 1), np.full(len(table), ~NOTHING)
    else:
        of = [positives.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("place", "score", "id")]
        whole, rest = np.divmod(of[1], 100)  # apart, as a score times a hundred may not fit into 64 bits
        low, high = (whole * p + up(rest * p / 100).astype(np.int64) for p, up in zip(percent, (np.ceil, np.floor)))
    return Anchors(_matrix(vectors, width), labels, ids, np.repeat(np.arange(len(table)), counts), low, high, size), of


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a window of scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Each component ``x``
    becomes ``floor(scale * x)``, so scores are exact whole numbers (they must fit into
    64 bits), and ties go to the smaller id.  Positives are the best rows with the
    anchor's label.  Negatives are the best rows of other labels that score between
    the two percentages ``window`` of the positive's score.

    Rows without id, label or vector, or with a null or non-finite component, take no
    part.  Shorter vectors end in zeros.  Repeated rows each count as partners, but
    no row with the anchor's own id does; of several rows with an anchor's id, the
    smallest by label and vector is the anchor.  Other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Every anchor meets every row, but
    only the best of ``ROW_GROUPS`` groups of rows leave the tasks.
    """
    infinity = F.lit(float("inf"))
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(fit & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    anchors = rows.where(is_anchor)
    rows, anchors = (d.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")) for d in (rows, anchors))
    anchors = stored(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    n_blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    nothing = F.lit(None).cast("array<struct<place: long, score: long, id: long>>")
    best = _best(rows, anchors.withColumn("positives", nothing), n_blocks, width, True, positives, window)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    best = best.withColumn("place", place.cast("long")).where(F.col("place") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("place", "score", "id")).alias("positives"))
    anchors = anchors.join(stored(best, "positives"), "id")

    found = _best(rows, anchors, n_blocks, width, False, negatives, window)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
