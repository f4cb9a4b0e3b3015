"""Mix sources to target weights, and deal the mix out to shards.

Every source's texts are laid end to end in a random order and cut into blocks
of equally many words.  A source's quota is a whole number of blocks; quotas
above its number of blocks repeat it.  A splitting tree divides all quotas among
the output shards: at each node, a multivariate hypergeometric draw says how many
blocks of each source go left, as if all blocks had been shuffled.  Blocks are then drawn
in a permuted order, so that each shard gets its own, and shuffled within it.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import stored, use_small_batches

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
LEAST_BLOCKS = 1024
MOST_BLOCKS = 500_000_000
ROWS_PER_BUCKET = 50_000


def cyclic_targets(totals: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), cap: int = 3) -> dict:
    """Words wanted of each source, sharing the sum of all by weight.

    Sources take the weights in turn, by code point, null last.  No target exceeds
    ``cap`` times its source's words; the excess goes to the others by weight.
    """
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, left = {}, float(sum(totals.values()))
    free = [name for name in names if totals[name] > 0]
    targets.update({name: 0.0 for name in names if totals[name] == 0})
    while free:
        share = left / sum(weight[name] for name in free)
        full = [name for name in free if weight[name] * share > cap * totals[name]]
        if not full:
            targets.update({name: weight[name] * share for name in free})
            break
        for name in full:
            targets[name] = float(cap * totals[name])
            left -= targets[name]
            free.remove(name)
    return targets


def split_quotas(quotas: list[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """(shard, source) numbers of blocks: row and column sums are exact, shards differ by one block at most."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)

    def split(colours: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            out[low] = colours
            return
        middle = (low + high) // 2
        taken = rng.multivariate_hypergeometric(
            colours, int(colours.sum()) * (middle - low) // (high - low), method="marginals"
        )
        split(taken, low, middle)
        split(colours - taken, middle, high)

    split(np.array(quotas, dtype=np.int64), 0, shards)
    return out


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of 0..size-1 for each ``key``, at ``index``.

    Four Feistel rounds permute the next power of four; values outside the range are permuted again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, size, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.ones(len(value), dtype=bool)
    with np.errstate(over="ignore"):
        while todo.any():
            h, m, k = half[todo], mask[todo], key[todo]
            left, right = value[todo] >> h, value[todo] & m
            for turn in range(4):
                mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
            value[todo] = (left << h) | right
            todo = value >= size
    return value.astype(np.int64)


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    text_key = F.xxhash64("text")
    return docs.select(
        "doc_id",
        text_key.alias("text_key"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", text_key, F.lit(seed)).alias("place"),
    )


def _laid_end_to_end(sized: DataFrame, buckets: int) -> DataFrame:
    """Add ``start``, the words of the source before the text in its random order.

    Sums run within buckets of the order and then over buckets, so that a large source spreads over many tasks.
    """
    spread = sized.withColumn("bucket", F.pmod(F.col("place"), F.lit(buckets)))
    within = "sum(size) over (partition by source, bucket order by place, size rows unbounded preceding) - size"
    before = "coalesce(sum(words) over (partition by source order by bucket rows between unbounded preceding and 1 preceding), 0)"
    offsets = spread.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    offsets = offsets.select(
        F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"), F.expr(before).alias("offset")
    )
    same = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bucket") == F.col("in_bucket"))
    return spread.withColumn("within", F.expr(within)).join(offsets, same).withColumn("start", F.col("offset") + F.col("within"))


def mix(docs: DataFrame, shards: int = 64, seed: int = 11, targets=cyclic_targets) -> DataFrame:
    """The rows of ``docs`` with what the mix takes of each.

    Columns: doc_id, text_key, source, size, source_size, target, taken, and pieces: the
    stretches taken (first word, number of words, shard, and order within the shard).
    ``targets`` maps the words of each source to the words wanted.  A null text has size 0 and is never taken; a null source is
    a source of its own.  Rows that repeat another are separate texts.  The same rows give the same mix in any order.
    One number per source and shard is held by the driver.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    sized = stored(_sized(docs, seed), "mix-sizes")
    totals = {row["source"]: (row["words"], row["n"]) for row in sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    wanted = targets({name: words for name, (words, _) in totals.items()})
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    least_block = -(-sum(words for words, _ in totals.values()) // MOST_BLOCKS)
    plan = []
    for name in names:
        words = totals[name][0]
        block = max(1, least_block, min(BLOCK_WORDS, words // LEAST_BLOCKS))
        blocks = -(-words // block)
        passes, rest = divmod(wanted[name], words) if words else (0, 0)
        plan.append((name, words, float(wanted[name]), block, blocks, int(passes) * blocks + min(blocks, round(rest / block))))
    dealt = split_quotas([row[-1] for row in plan], shards, np.random.default_rng(seed)).cumsum(axis=0)
    rows = [(i, *row, [int(n) for n in dealt[:, i]]) for i, row in enumerate(plan)]
    sources = spark.createDataFrame(
        rows,
        "number long, of_source string, source_size long, target double, block long, blocks long, quota long, ends array<long>",
    )
    buckets = max(1, -(-max((n for _, n in totals.values()), default=0) // ROWS_PER_BUCKET))
    laid = _laid_end_to_end(sized, buckets).join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("of_source"))
    )

    def drawn(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    order = F.pandas_udf(drawn, "long")
    passes = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("quota") - 1) / F.col("blocks")))).alias("turn")
    first, last = F.floor(F.col("start") / F.col("block")), F.floor((F.col("start") + F.col("size") - 1) / F.col("block"))
    cut = (
        laid.where("size > 0 and quota > 0")
        .select("*", F.explode(F.sequence(first, last)).alias("at"))
        .select("*", passes)
        .withColumn("rank", F.col("turn") * F.col("blocks") + order("at", "blocks", F.col("number") * 16 + F.col("turn")))
        .where("rank < quota")
    )
    begin = F.greatest(F.col("at") * F.col("block"), F.col("start"))
    end = F.least((F.col("at") + 1) * F.col("block"), F.col("start") + F.col("size"))
    piece = F.struct(
        (begin - F.col("start")).alias("first"),
        (end - begin).alias("words"),
        F.array_size(F.filter("ends", lambda e: e <= F.col("rank"))).alias("shard"),
        F.xxhash64("number", "rank", F.lit(seed)).alias("order"),
    )
    pieces = cut.select("place", "start", "number", piece.alias("piece")).groupBy("number", "start", "place").agg(
        F.array_sort(F.collect_list("piece")).alias("pieces")
    )
    kept = laid.select("doc_id", "text_key", "source", "size", "source_size", "target", "number", "start", "place")
    none = F.array().cast("array<struct<first:bigint,words:bigint,shard:int,order:bigint>>")
    joined = kept.join(pieces, ["number", "start", "place"], "left")
    held = F.when((F.col("size") > 0) & F.col("pieces").isNotNull(), F.col("pieces")).otherwise(none)
    return joined.select(
        "doc_id",
        "text_key",
        "source",
        "size",
        "source_size",
        "target",
        F.aggregate(held, F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"),
        held.alias("pieces"),
    )


def mixed_texts(docs: DataFrame, shards: int = 64, seed: int = 11, targets=cyclic_targets) -> DataFrame:
    """The mix itself: doc_id, source, shard, order and text of every stretch taken, each shard in its shuffled order.

    Texts are cut at word starts and keep their white space.
    """
    taken = mix(docs, shards, seed, targets).where("taken > 0")
    taken = taken.groupBy("doc_id", "text_key", "source").agg(F.flatten(F.collect_list("pieces")).alias("pieces"))
    taken = taken.select(F.struct("doc_id", "text_key").alias("of"), "pieces", F.col("source").alias("from_source"))
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("of"), "text")
    joined = texts.dropDuplicates(["of"]).join(taken, "of")

    def cut(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.Series:
        parts = []
        for text, first, words in zip(texts, firsts, counts, strict=True):
            starts = [found.start() for found in re.finditer(WORD, text)]
            borders = [0, *starts[1:], len(text)]
            parts.append([text[borders[skip] : borders[skip + n]] for skip, n in zip(first, words, strict=True)])
        return pd.Series(parts)

    stretches = F.pandas_udf(cut, "array<string>")("text", "pieces.first", "pieces.words")
    pieces = joined.select("of.doc_id", "from_source", F.explode(F.arrays_zip("pieces", stretches.alias("text"))).alias("piece"))
    return (
        pieces.select(
            "doc_id",
            F.col("from_source").alias("source"),
            "piece.pieces.shard",
            "piece.pieces.order",
            "piece.text",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "order", "doc_id")
    )
