"""Each operator of this package over the tables of one folder.

Every function takes ``(spark, source_dir)``, applies one operator to the whole
table and returns one row for each of its rows, with the operator's decisions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.llm import archives, contamination, credentials, embeddings, languages, lines, mixing, near, phrases, quality, repeats, tokens
from gatherscope.session import scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document under the 32k-piece model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_counts(_table(spark, source_dir, "documents"), model)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; the rest are marked held_out."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = languages.learn_profiles(docs.where(~held_out))
    return languages.predict_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and whether they make up a twentieth of it."""
    found = contamination.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of credentials in every document, from a fresh ledger."""
    found = credentials.find_secrets(_table(spark, source_dir, "documents"), scratch_path(spark, "secret-ledger"))
    kinds = [kind for kind, _, _ in credentials.BASE_RULES]
    base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    counts = [credentials.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(credentials.spans_text(base), 256).alias("base_sha256"),
        credentials.spans_text(F.col("spans")).alias("spans"),
    )


def mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2 and 3 in turn, takes of every document."""
    return mixing.mix(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.size("pieces").alias("n_pieces")
    )


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture history of all pages, written to WARC archives and read back."""
    return archives.archive_pages(_table(spark, source_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality and toxicity of every document, and whether both are good enough to keep it."""
    docs = _table(spark, source_dir, "documents")
    return quality.judge(docs, quality.learn(docs, _table(spark, source_dir, "labels")))


def line_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents hold, and how many it lost."""
    return lines.drop_recurring_lines(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to, and which one stands for it."""
    return near.near_duplicates(_table(spark, source_dir, "documents"))


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links of every vector to others of its label and nearly its direction, and the group they form."""
    return embeddings.link_vectors(_table(spark, source_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together far more often than apart."""
    return phrases.collocations(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    kept = F.sha2("kept", 256).alias("kept_sha256")
    return repeats.remove_repeats(_table(spark, source_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", kept)
