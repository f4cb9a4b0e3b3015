"""Find benchmark passages in training texts, and remove the texts that hold too much of them.

Benchmark items are cut into windows of consecutive normalised words.  Their
hashes form a small table that is broadcast to the scan of the training texts.
A text that holds a window of 13 words also holds its own 7 words that start at some
multiple of 7 inside it, so the scan looks up only those, and then the windows around
each that a benchmark has too.  Hits are verified word by word, and only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import ascii_lower, broadcast_if_small

WINDOW = 13
MAX_BROADCAST_WINDOWS = 2_000_000
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; empty for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), NO_WORD), ""), F.array().cast("array<string>"))


def _run_hashes(words: Column, length: int, step: int) -> Column:
    """Hash of the run of ``length`` words at every ``step``-th word, in order."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1, F.lit(step))
    return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, length)))


def _chunks_in_context(words: Column, window: int, length: int) -> Column:
    """The hash of every ``length``-th run of ``length`` words, with the few words of all windows around it.

    ``context`` begins at word ``start``.  Only these short stretches leave the scan,
    so a row's size does not depend on how long its text is.
    """

    def chunk(at: Column) -> Column:
        start = F.greatest(F.lit(1), at + length - window)
        return F.struct(
            F.xxhash64(F.slice(words, at, length)).alias("chunk"),
            start.alias("start"),
            F.slice(words, start, at + window - start).alias("context"),
        )

    return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1, F.lit(length)), chunk)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: n (words), hash, words, and items holding it.

    An item of fewer than ``window`` words is one window; one without words, or with a null item_id, has none.
    """
    items = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("start")
    windows = items.select("item_id", "words", "n", starts).select(
        "item_id", "n", F.slice("words", F.col("start"), F.col("n")).alias("passage")
    )
    return windows.groupBy("n", F.xxhash64("passage").alias("hash"), "passage").agg(
        F.collect_set("item_id").alias("items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = 0.05) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit, item_ids and contaminated, besides text_key.

    A word is hit when it lies in any occurrence of a benchmark window.  A text is
    contaminated when it has hits and they make up ``min_share`` of its words.
    Null and empty texts have no words and no hits.  Rows that repeat a doc_id
    are told apart by ``text_key``, a hash of the text; equal rows get equal results.
    """
    windows = benchmark_windows(benchmark, window)
    lengths = sorted(row["n"] for row in windows.select("n").distinct().collect())
    key = F.xxhash64("text").alias("text_key")
    texts = docs.select("doc_id", key, words_of(F.col("text")).alias("words"))
    hits = None
    for n in lengths:
        half = (n + 1) // 2
        known = windows.where(F.col("n") == n)
        runs = known.select(F.explode(_run_hashes(F.col("passage"), half, 1)).alias("chunk")).distinct()
        scanned = texts.where(F.size("words") >= n).select(
            "doc_id", "text_key", F.inline(_chunks_in_context(F.col("words"), n, half))
        )
        met = scanned.join(broadcast_if_small(runs, MAX_BROADCAST_WINDOWS), "chunk")
        within = F.explode(F.sequence(F.lit(1), F.size("context") - n + 1)).alias("at")
        near = met.select("doc_id", "text_key", "start", "context", within).select(
            "doc_id",
            "text_key",
            (F.col("start") + F.col("at") - 1).alias("first"),
            F.slice("context", F.col("at"), n).alias("run"),
        )
        found = (
            near.withColumn("hash", F.xxhash64("run"))
            .join(broadcast_if_small(known, MAX_BROADCAST_WINDOWS), "hash")
            .where(F.col("run") == F.col("passage"))
            .select("doc_id", "text_key", "first", (F.col("first") + n - 1).alias("last"), "items")
        )
        hits = found if hits is None else hits.unionByName(found)
    counted = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    if hits is None:
        counted = counted.withColumns({"n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>")})
    else:
        per_text = hits.groupBy("doc_id", "text_key").agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("item_ids"),
        )
        per_text = per_text.select(F.col("doc_id").alias("hit_doc"), F.col("text_key").alias("hit_key"), "n_hit", "item_ids")
        same = F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_key") == F.col("hit_key"))
        counted = counted.join(per_text, same, "left").select(
            "doc_id",
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    enough = F.col("n_hit") >= F.ceil(F.col("n_words") * F.lit(min_share).cast("decimal(9,6)"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & enough)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = 0.05) -> DataFrame:
    """Rows of ``docs``, all columns kept, whose text is not contaminated; see ``contamination``."""
    bad = contamination(docs, benchmark, window, min_share).where("contaminated").select(
        F.struct(F.col("doc_id").alias("doc"), F.col("text_key").alias("key")).alias("bad")
    )
    # The rows travel as one column, so that their names can't clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("bad.doc")) & (F.xxhash64("row.text") == F.col("bad.key"))
    return rows.join(bad.distinct(), same, "left_anti").select("row.*")
