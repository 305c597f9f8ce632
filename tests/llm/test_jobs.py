"""The jobs over whole tables, and the pipeline, against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarmac.llm import jobs
from tarmac.session import scratch_path

TOXIC = set(range(100, 140))
INSULTS = ["idiot", "moron", "scum"]
EXTRA = ("score", "_id", "_key", "_text_key", "_copy", "row", "id", "key", "copies")


def _words(r, n):
    return " ".join(f"{r.choice('bdfglmnprst')}{r.choice('aeiou')}{r.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(21)
    texts = {i: _words(r, 60) + "\nAll rights reserved" * (i % 3 == 0) for i in range(60)}
    item = _words(r, 25)
    texts |= {60: texts[1], 61: texts[2] + " end", 62: f"{texts[4]} {item} {texts[5]}", 63: "", 64: None, 65: "", 66: 'token = "abcdefghijklmnop"'}
    texts |= {i: f"{_words(r, 20)} you {r.choice(INSULTS)} {_words(r, 9)} {r.choice(INSULTS)}! {_words(r, 9)} {r.choice(INSULTS)}" for i in TOXIC}
    folder = scratch_path(spark, "corpus")
    docs = spark.createDataFrame([(i, t, ["web", "book", None][i % 3]) for i, t in texts.items()], "doc_id long, text string, source string")
    for column in EXTRA:
        docs = docs.withColumn(column, F.concat(F.lit(column), "doc_id"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i in TOXIC)) for i in [*range(60), *TOXIC]], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_stages_reject_what_they_should_and_keep_other_columns(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"toxicity": TOXIC, "near duplicates": {60, 61}, "benchmark decontamination": {62}, "source mix": set()}
    left = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        path = scratch_path(spark, "stage")
        found.write.parquet(path)
        docs, left = spark.read.parquet(path), left - gone[name]
        rows = docs.collect()
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in EXTRA) and all(r.text == texts[r.doc_id] for r in rows)
        ids = {r.doc_id for r in rows}
        assert ids <= left and (name == "source mix" or not left - ids)
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == docs.count() and "ids" in tokens.columns


def test_toxicity_scores(spark, tables):
    folder, texts = tables
    found = jobs.document_toxicity(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.collect()
    assert {r.doc_id for r in rows if r.held_out} == {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {r.doc_id for r in rows if r.predicted} == TOXIC and all(r.predicted == (r.score >= 0.5) for r in rows)


def test_common_lines_and_secrets(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r[1:] for r in jobs.document_common_lines(spark, folder).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if line != "All rights reserved"]
        assert found[i] == (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    secrets = {r.doc_id: r[1:] for r in jobs.document_secrets(spark, folder).collect()}
    place = "assign:0:25"
    assert secrets.pop(66) == (1, 0, 0, hashlib.sha256(place.encode()).hexdigest(), place)
    assert set(secrets.values()) == {(0, 0, 0, hashlib.sha256(b"").hexdigest(), "")}


def test_near_duplicates_of_two_words(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in jobs.document_near_duplicates(spark, folder).collect()}
    assert found[60].__fields__ == ["doc_id", "n_shingles", "component_id", "kept"]
    for i, text in texts.items():
        words = (text or "").lower().split()
        assert found[i].n_shingles == (len(set(zip(words, words[1:]))) or len(words[:1]))
        assert found[i].component_id == {60: 1, 61: 2}.get(i, i) and found[i].kept == (i not in (60, 61))


def test_mix_counts_words(spark, tables):
    folder, texts = tables
    found = jobs.source_mix(spark, folder).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in found} == size
    # In order of names: book weighs 1, web 2, null 3; none can take three times its size.
    for weight, rest in ((1, 1), (2, 0), (3, 2)):
        rows = [r for r in found if r.doc_id % 3 == rest]
        target = sum(size.values()) * weight / 6
        assert {r.source_size for r in rows} == {sum(size[r.doc_id] for r in rows)}
        assert all(r.target == pytest.approx(target) for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= 150


def test_tokens_and_fingerprints(spark, tables):
    folder, texts = tables
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    found, at = {r.doc_id: r[1:] for r in jobs.document_tokens(spark, folder).collect()}, 0
    for i in sorted(texts):
        ids = [*model.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert found[i] == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    prints = {r.doc_id: r for r in jobs.document_fingerprints(spark, folder).collect()}
    assert prints[1].fingerprint == prints[60].fingerprint != prints[2].fingerprint
    assert all(0 <= x <= 1 for r in prints.values() for x in (r.near_edited, r.near_next))
    assert {r.item_id for r in jobs.document_leaks(spark, folder).where("doc_id = 62").collect()} == {1}
