"""Toxicity scores from weak supervision.

Many voters look at a text: shares of a lexicon of toxic words and word
beginnings, and patterns of abusive writing.  Each votes "toxic" or abstains.
A generative label model estimates from their agreement, over all documents, how
accurate the voters are and which of them repeat each other.  Its posterior
labels train a linear classifier, which scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarmac.llm.words import Words, mix, ngrams, word_blocks
from tarmac.session import stored

PREFIXES = (4, 5, 6, 8)  # a word's beginnings, in bytes, that can be lexicon entries
LEXICON_VOTERS = 24
SAMPLE_PER_CLASS = 10_000
MAX_TERMS = 20_000
LEAST_PRECISION = 0.95  # share of toxic documents among those with a lexicon term
DEFAULT_RATE = 0.05  # share of toxic documents where no labels tell

# Insults that the lexicon starts from; labelled documents add what else marks toxic texts.
INSULTS = """
idiot moron stupid loser pathetic worthless disgusting scum trash clown
dummkopf arschloch schwachkopf vollidiot abschaum wertlos
connard imbécile crétin abruti ordure minable
estúpido imbécil gilipollas basura escoria patético
""".split()

PATTERNS = (
    r"(?:[A-Z]{4,}[^A-Za-z]+){3}",  # shouting: three words in capitals in a row
    r"!{2,}",
    r"[A-Za-z][*@$#]+[A-Za-z]",  # letters masked by symbols
    r"(?i)\b(?:you|du|tu|toi)\b[^.!?\n]{0,40}!",
)
VOTERS = LEXICON_VOTERS + len(PATTERNS)


@dataclass
class ToxicityModel:
    """Lexicon terms by hash, each with its voter and its weight in the linear classifier."""

    terms: np.ndarray
    voters: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each text and term that occurs in it, once."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.uint64((1 << 20) - 1)
        known = np.zeros(1 << 20, bool)
        known[self.terms & low] = True
        found = []
        for hashes, word in _terms(words):
            word, hashes = word[maybe := known[hashes & low]], hashes[maybe]
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            text = np.searchsorted(words.first, word, "right") - 1
            found.append((text * len(self.terms) + at)[self.terms[at] == hashes])
        return np.divmod(np.unique(np.concatenate(found)), len(self.terms))


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Possible lexicon entries, words and word beginnings: the hash, and the word it is from."""
    length = words.ends - words.starts
    for size in PREFIXES:
        word = np.flatnonzero(length >= size)
        yield words.hashes(words.starts[word], words.starts[word] + size), word
    yield words.hashes() + np.uint64(1), np.arange(len(length))


def fit_toxicity(texts: DataFrame, labelled: DataFrame, rate: float = DEFAULT_RATE) -> ToxicityModel:
    """Fit the voters and the classifier.

    ``texts`` has a column ``text``: the voters' accuracies and correlations are
    estimated over all of it.  ``labelled`` has ``text`` and ``toxic`` (1 or 0)
    for a bounded sample of rows, see :func:`label_sample`; copies in it count
    once.  ``rate`` is the share of toxic documents.  Without labels, the
    built-in insults are the lexicon.
    """
    sample = stored(_distinct_texts(labelled), "labelled")
    model = _lexicon(sample, rate)
    power = _voter_power(texts, model, rate)
    return _train(sample, model, power, rate)


def label_sample(labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id") -> tuple[DataFrame, float]:
    """At most ``per_class`` ids labelled toxic (1) and as many clean ones (0), the same on each run.

    Also returns the share of toxic ones among all ``labels``.  Labels other than 1 and 0 are left out.
    """
    rate = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0] or DEFAULT_RATE
    clean, toxic = (labels.where(F.col("toxic") == c).select(id_col, "toxic").orderBy(F.xxhash64(id_col), id_col).limit(per_class) for c in (0, 1))
    return clean.unionByName(toxic), min(rate, 0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row of ``docs``; it depends on the whole text alone.

    A null or empty text scores as one without any lexicon term.
    """
    columns = [c for c in docs.columns if c != "score"]
    schema = StructType([*(docs.schema[c] for c in columns), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for words in word_blocks(batch.column(text_col)):
                text, term = model.hits(words)
                scores[words.rows] = np.bincount(text, model.weights[term], len(words.first) - 1)
            scores = 1 / (1 + np.exp(-np.clip(scores + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(scores)], schema.names)

    return docs.select(*columns).mapInArrow(run, schema)


def _distinct_texts(sample: DataFrame) -> DataFrame:
    """Drop copies and near copies, whose words would look like a habit of toxic texts.

    Texts of one label that agree in all of a few hash minima count once: the first by code point stays."""
    keys = [f"k{i}" for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                hashes = words.hashes()
                minima = []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    runs = ngrams(hashes[a:b], min(5, max(1, b - a)))
                    minima.append([(runs * np.uint64(2 * i + 3)).min() if len(runs) else 0 for i in range(len(keys))])
                rest = [batch.column(c).slice(words.rows.start, len(minima)) for c in ("text", "toxic")]
                yield pa.RecordBatch.from_arrays([*rest, *(pa.array(c.view(np.int64)) for c in np.array(minima, np.uint64).T.copy())], ["text", "toxic", *keys])

    schema = StructType([sample.schema["text"], sample.schema["toxic"]])
    for key in keys:
        schema = schema.add(key, "long")
    return sample.mapInArrow(run, schema).groupBy("toxic", *keys).agg(F.min("text").alias("text")).select("text", "toxic")


def _lexicon(sample: DataFrame, rate: float) -> ToxicityModel:
    """Terms that mark toxic texts, beyond what chance would explain, and the built-in insults."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for words in word_blocks(batch.column("text")):
                found = [np.stack([hashes, (np.searchsorted(words.first, word, "right") - 1).astype(np.uint64)], 1) for hashes, word in _terms(words)]
                once = np.unique(np.concatenate(found), axis=0)
                toxic = labels[words.rows][once[:, 1].astype(np.int64)]
                terms, inverse = np.unique(once[:, 0], return_inverse=True)
                columns = [terms.view(np.int64), np.bincount(inverse, toxic, len(terms)).astype(np.int64), np.bincount(inverse, minlength=len(terms))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "toxic", "docs"])

    sizes = sample.agg(F.count("*"), F.avg("toxic")).first()
    share = min(max(sizes[1] or 0.5, 0.01), 0.99)
    counts = sample.mapInArrow(count, "term long, toxic long, docs long")
    terms = stored(counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where("toxic >= 3"), "terms")
    p = (F.col("toxic") / F.col("docs")).alias("p")
    # Chernoff's bound on the chance of so many toxic texts, against the number of terms tried.
    evidence = F.col("docs") * (p * F.log(p / share) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - share))).otherwise(0.0))
    # Clean documents with the term, were the classes as large in the sample as they are in the corpus.
    clean = (F.col("docs") - F.col("toxic")) * (share / (1 - share) * (1 - rate) / rate)
    precise = (p > share) & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + clean))
    strong = terms.where(precise).withColumn("evidence", evidence).where(F.col("evidence") > float(np.log(max(terms.count(), 1)) + 2))
    rows = strong.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).select("term").collect()

    insults = next(word_blocks(pa.array([" ".join(INSULTS)]))).hashes() + np.uint64(1)
    terms = np.union1d(insults, np.array([r.term for r in rows], np.int64).view(np.uint64))
    # Terms are dealt to the voters at random, so several voters know each habit of speech.
    return ToxicityModel(terms, (mix(terms) % np.uint64(LEXICON_VOTERS)).astype(np.int64), np.zeros(len(terms)))


def _votes(model: ToxicityModel, words: Words, texts: pa.Array) -> np.ndarray:
    """Which voters call each text toxic."""
    votes = np.zeros((len(words.first) - 1, VOTERS), bool)
    text, term = model.hits(words)
    votes[text, model.voters[term]] = True
    texts = pc.fill_null(texts.slice(words.rows.start, len(votes)), "")
    for i, pattern in enumerate(PATTERNS):
        votes[:, LEXICON_VOTERS + i] = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return votes


def _voter_power(texts: DataFrame, model: ToxicityModel, rate: float) -> np.ndarray:
    """Log-odds that each voter's "toxic" adds, from how often the voters agree over all texts.

    Given the class, voters are taken to be independent.  Then two voters vary
    together by rate * (1 - rate) * d_i * d_j, where d is the difference of a
    voter's hit rates between the classes.  Pairs that fit badly are correlated
    for another reason: they are left out of the fit, and share their weight.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((VOTERS, VOTERS)), 0
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                votes = _votes(model, words, batch.column("text")).astype(np.float32)
                both += votes.T @ votes
                rows += len(votes)
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([both.reshape(-1).tolist()])], ["rows", "both"])

    counts = texts.select("text").mapInArrow(count, "rows long, both array<double>")
    cells = counts.select("rows", F.posexplode("both").alias("cell", "n")).groupBy("cell").agg(F.sum("rows").alias("rows"), F.sum("n").alias("n")).collect()
    both, rows = np.zeros(VOTERS * VOTERS), max([1, *(r.rows for r in cells)])
    for r in cells:
        both[r.cell] = r.n / rows
    both = both.reshape(VOTERS, VOTERS)
    mean = both.diagonal()
    together = both - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    used = ~np.eye(VOTERS, dtype=bool)
    factor = np.where(np.arange(VOTERS) < LEXICON_VOTERS, spread, 0) * 0.5
    for _ in range(20):
        for i in range(VOTERS):
            w = used[i]
            factor[i] = max(0.0, together[i, w] @ factor[w] / max((factor[w] ** 2).sum(), 1e-12))
        rest = (together - np.outer(factor, factor)) / np.outer(spread, spread)
        used = (np.abs(rest) < 0.2) & ~np.eye(VOTERS, dtype=bool)
    apart = np.minimum(factor / np.sqrt(rate * (1 - rate)), 1.0)
    toxic, clean = np.clip(mean + (1 - rate) * apart, 1e-6, 1 - 1e-6), np.clip(mean - rate * apart, 1e-4, 1 - 1e-6)
    repeats = 1 + np.where(used | np.eye(VOTERS, dtype=bool), 0, np.maximum(rest, 0)).sum(1)
    return np.maximum(np.log(toxic / clean), 0) / repeats


def _train(sample: DataFrame, model: ToxicityModel, power: np.ndarray, rate: float) -> ToxicityModel:
    """Logistic regression of the label model's posterior on the lexicon terms."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column("text")):
                odds = np.log(rate / (1 - rate)) + _votes(model, words, batch.column("text")) @ power
                text, term = model.hits(words)
                ends = np.searchsorted(text, np.arange(len(odds) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(1 / (1 + np.exp(-odds))), pa.ListArray.from_arrays(pa.array(ends), pa.array(term))], ["toxic", "terms"])

    rows: list[Row] = sample.select("text").mapInArrow(look, "toxic double, terms array<long>").collect()
    target = np.array([r.toxic for r in rows])
    text = np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows])
    term = np.array([t for r in rows for t in r.terms], np.int64)
    weights, bias = np.zeros(len(model.terms)), float(np.log(rate / (1 - rate)))
    scale = 1 + np.bincount(term, minlength=len(weights))
    for _ in range(300 if len(rows) else 0):
        error = target - 1 / (1 + np.exp(-np.clip(np.bincount(text, weights[term], len(rows)) + bias, -30, 30)))
        weights += 2 * (np.bincount(term, error[text], len(weights)) - 0.01 * weights) / np.sqrt(scale * scale.max())
        bias = min(bias + error.mean(), -1.0)
    return ToxicityModel(model.terms, model.voters, weights, bias)
