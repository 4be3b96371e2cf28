"""From raw documents to training sequences, in five stages.

Every stage is a function of ``(spark, docs, root)``.  Its result is written as
Parquet and read again as the ``docs`` of the next, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm import line_dedup, ngram_join, packing, quality, secret_scan
from ledgerlens.session import stage
from ledgerlens.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, which only rows that are equal as a whole share.
    Keys are in the order of ``doc_id``, missing ids last."""
    missing = [F.col(c).isNull() for c in docs.columns]
    return docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id",
                                               F.xxhash64(*docs.columns, *missing).alias("hash")))


def _keep(keyed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows whose ``row_key`` is in ``verdicts``."""
    return keyed.join(verdicts.select("row_key").distinct(), "row_key", "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = _keyed(docs)
    return _keep(keyed, quality.score(keyed, "row_key").where("kept")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave one line of every group of similar lines; ``n_chars`` follows the text."""
    cleaned = line_dedup.dedup_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave one row of every group of similar documents, that with the smallest id.
    Of rows that are repeated as a whole, one stays."""
    keyed = _keyed(docs)
    found = ngram_join.similar_documents(keyed, "row_key")
    return _keep(keyed, found.where("row_key = component_id")).dropDuplicates(["row_key"]).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the text."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into pieces and place these in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", drop_similar),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
