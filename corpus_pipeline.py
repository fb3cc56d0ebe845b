"""Training corpus from stored documents: filter, clean, thin out, decontaminate, encode.

``run(spark, tables_dir)`` applies the ``STAGES`` in order. Every stage takes
``(spark, docs, tables_dir)`` with all that the one before kept, stored as
Parquet, so a lost executor costs at most the stage that is running. All but
the last return the columns of ``documents``.

A stage judges rows, not ids: rows without an id or with a repeated one are
handled like others. Rows without text count as empty texts, which the
classifier or the rules reject. An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.benchmark_overlap import mark_passages
from pedalflow.llm.byte_pairs import BytePairs, encode
from pedalflow.llm.jaccard_join import similar_texts
from pedalflow.llm.line_rules import judge_lines
from pedalflow.llm.quality_classifier import THRESHOLD, held_out, score, train
from pedalflow.llm.tables import saved
from pedalflow.session import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Most words in 100 that may be benchmark passages; a text with more goes.
MOST_COPIED = 50


def _keyed(docs: DataFrame, *others: str) -> DataFrame:
    """The texts, with all other columns as ``row``."""
    return docs.select(F.struct(*[c for c in COLUMNS if c not in ("text", "n_chars")]).alias("row"), "text", *others)


def _documents(rows: DataFrame, text: str) -> DataFrame:
    return rows.select("row.doc_id", F.col(text).alias("text"), "row.lang", "row.source", F.length(text).cast("long").alias("n_chars")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor."""
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    whole = docs.select(F.struct(*COLUMNS).alias("row"), "text")
    return score(whole, model, "row").where(F.col("score") >= THRESHOLD).select("row.*")


def keep_clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut menus, notices and noise from texts; drop documents that fail the rules or lose too much."""
    return _documents(judge_lines(docs.select(*COLUMNS)).where("kept"), "clean_text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-copies (five words, 80 percent)."""
    keyed = docs.select(*COLUMNS).withColumn("key", F.struct("doc_id", F.xxhash64("text", "lang", "source").alias("hash")))
    groups = similar_texts(keyed, "key", size=5, percent=80)
    firsts = groups.where("key = component_id").select("key").distinct()
    return keyed.dropDuplicates(["key"]).join(firsts, "key", "left_semi").select(*COLUMNS)


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages from texts; drop documents that consist mostly of them."""
    marked = mark_passages(_keyed(docs), read_table(spark, tables_dir, "benchmark"), id_column="row")
    return _documents(marked.where(f"100 * n_hit <= {MOST_COPIED} * n_words"), "clean_text")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: ``tokens`` has the ids as little-endian unsigned 32-bit integers."""
    vocabulary = BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = encode(_keyed(docs), vocabulary, "row")
    return found.select("row.*", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_clean_lines),
    ("similar documents", keep_one_of_each),
    ("benchmark passages", cut_benchmark),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
