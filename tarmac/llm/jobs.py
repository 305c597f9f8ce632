"""Jobs that apply the corpus operators to whole tables of a folder.

Each takes ``(spark, folder)``, reads ``{folder}/{table}.parquet`` and returns a
DataFrame.  Functions that also take ``docs`` are steps of a corpus pipeline:
they work on the documents given and read other tables from the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.chat import maximal_conversations
from tarmac.llm.decontamination import drop_leaks, find_leaks
from tarmac.llm.fingerprints import compare_edited
from tarmac.llm.lines import keep_lines, line_bitmaps
from tarmac.llm.main_text import extract_main_text
from tarmac.llm.mixing import mix_sources, take_copies
from tarmac.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tarmac.llm.secret_scan import KINDS, scan_secrets
from tarmac.llm.tables import read_table, whole_rows
from tarmac.llm.token_store import read_tokens, write_tokens
from tarmac.llm.toxicity import fit_toxicity, label_sample, score_toxicity
from tarmac.llm.url_filter import judge_urls
from tarmac.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that isn't the start of a longer one, rendered for training."""
    return maximal_conversations(read_table(spark, folder, "conversations"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every web page by its address and by the links between hosts."""
    return judge_urls(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes whose sources weigh 1, 2, 3, 1, ... with three repeats at most."""
    return mix_sources(read_table(spark, folder, "documents")).drop("text_key")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more share: line counts and a digest of what stays."""
    docs = read_table(spark, folder, "documents")
    return keep_lines(docs, line_bitmaps(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: two-word shingles, at least 80 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2).drop("class_id", "text_key")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, against that of an edited copy and of the next document."""
    return compare_edited(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into a packed store and report each document as read back from it."""
    return read_tokens(spark, _tokenize(spark, read_table(spark, folder, "documents")), with_ids=False)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, verbatim or edited."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: plain ones by kind and as a digest, and all places, those found by decoding included."""
    plain = F.filter("secrets", lambda s: ~s.decoded)
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long")
    places = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(places(plain).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below 0.5 for toxicity."""
    model = _toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(whole_rows(docs, "doc_id", "text", keep_text=True), model).where("score < 0.5").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 80 % alike."""
    return drop_near_duplicates(docs)


def reject_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return take_copies(docs, mix_sources(docs))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, read back from a packed store."""
    return read_tokens(spark, _tokenize(spark, docs))


def _held_out() -> Column:
    """A fixed fifth of the documents, whose labels serve for evaluation only."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _toxicity_model(docs: DataFrame, labels: DataFrame):
    # The sample has a bounded number of rows, so it is safe to broadcast.
    sample, rate = label_sample(labels.where(~_held_out()))
    return fit_toxicity(docs, docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), rate)


def _tokenize(spark: SparkSession, docs: DataFrame) -> str:
    """Write ``docs`` to a new token store and return its path; ``TOKENIZER_DIR`` names the folder of tokenizer files."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        tokenizer = f.read()
    path = scratch_path(spark, "tokens")
    write_tokens(docs, path, tokenizer, END_ID, by_word=True)
    return path
