"""Jobs that prepare the ``documents`` and ``pages`` of a folder of tables for training.

Every job takes ``(spark, root)``, where ``root`` holds ``documents.parquet``
(doc_id, text, lang, source) and ``pages.parquet`` (page_id, url, html), and works
on the whole table.  Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm import best_fit, exact_dedup, line_dedup, ngram_join, packing, personal_data, piece_sampling, quality
from ledgerlens.llm import secret_scan, sharding, warc
from ledgerlens.llm.spans import span_list
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _span_columns(spans: str, base: tuple[str, ...]) -> list[Column]:
    """A count for each base kind, a hash of all base spans, and all spans as text."""
    own = F.filter(spans, lambda s: s["kind"].isin(*base))
    return [*[_count(spans, k) for k in base], F.sha2(span_list(own), 256).alias("base_sha256"),
            span_list(F.col(spans)).alias("spans")]


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into SentencePiece pieces drawn for its id, with their number
    and whether decoding them gives back the text."""
    model = _tokenizer("piece_bpe_32k.model")
    pieces = piece_sampling.encode(_table(spark, root, "documents"), model, decoded=True)
    return pieces.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                         F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents with one line left of every group of equal or similar lines."""
    return line_dedup.dedup_lines(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle into eight equal shards."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy of its text that stays, ignoring the case of A-Z."""
    digest = F.sha2(exact_dedup.lower_ascii(F.coalesce("text", F.lit(""))), 256).alias("text_sha256")
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"), "doc_id", "text", [digest]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of certain spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    return found.select("doc_id", *_span_columns("spans", personal_data.BASE_KINDS))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the smallest id of those that share 80 % of their five-word
    shingles with it, directly or through others."""
    return ngram_join.similar_documents(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, root, "documents"))
    return found.select("doc_id", *_span_columns("secrets", secret_scan.BASE_KINDS))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in training sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_fit_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in as few sequences of 2048 tokens as
    best-fit decreasing needs."""
    pieces = best_fit.pack_best_fit(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into WARC archives under the checkpoint folder, equal pages
    once, and list the records as read back from there."""
    pages = warc.mark_revisits(_table(spark, root, "pages"), "page_id", "html")
    records = warc.read_archives(warc.write_archives(pages, work_dir(spark, "warc")), payload=False)
    return records.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"), "target_uri", "verified")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, divergence from the language, and verdict for every document."""
    return quality.score(_table(spark, root, "documents"))
