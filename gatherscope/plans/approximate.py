"""Approximate counts, quantiles, similar-pair search and per-group sampling.

Distinct counts use mergeable HLL sketches built per group, so a topic's
reach is a union of its groups' sketches and never a distinct over all of its
members.  Counts whose estimate is small are recomputed exactly, which keeps
small values exact at a cost bounded by those small sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.functions import whole_hours_between
from gatherscope.operators.engagement import event_answers
from gatherscope.operators.overlap import membership_edges
from gatherscope.plans.staging import Staged

# HLL sketch size: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14
# Estimates up to this value are replaced by exact counts.
EXACT_BELOW = 1000
# Rank accuracy of approximate percentiles: 1 / accuracy of the count.
QUANTILE_ACCURACY = 10000
# MinHash signature: BANDS bands of ROWS_PER_BAND hashes each.
BANDS = 40
ROWS_PER_BAND = 3
# Pairs below this exact Jaccard similarity are not reported.
JACCARD_THRESHOLD = 0.5
# Sample size per group and the number of salted sub-groups a group is split into.
SAMPLE_SIZE = 100
SAMPLE_SALTS = 64


def _estimate(sketch_col: str) -> F.Column:
    return F.hll_sketch_estimate(sketch_col).cast("long")


def approx_topic_reach(s: Staged) -> DataFrame:
    """Topics with exact group and event counts and an HLL estimate of the users reached."""
    topic_groups = s.topics.select("topics", "group_id").distinct()
    edges = membership_edges(s.users)
    group_sketches = edges.groupBy("group_id").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"))
    group_events = s.events.groupBy("group_id").agg(F.count("*").alias("n_events"))
    per_topic = (
        topic_groups.join(group_sketches, "group_id", "left")
        .join(group_events, "group_id", "left")
        .groupBy("topics")
        .agg(
            F.count("*").cast("long").alias("group_count"),
            F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("events_count"),
            F.hll_union_agg("sketch", True).alias("sketch"),
        )
        .select("topics", "group_count", "events_count", F.coalesce(_estimate("sketch"), F.lit(0)).alias("estimate"))
    )
    small = per_topic.where(F.col("estimate") <= EXACT_BELOW).select("topics")
    small_groups = topic_groups.join(small, topic_groups["topics"].eqNullSafe(small["topics"]), "left_semi")
    exact = (
        small_groups.join(edges, "group_id")
        .select("topics", "user_id")
        .distinct()
        .groupBy("topics")
        .agg(F.count("*").cast("long").alias("exact"))
        .withColumnRenamed("topics", "_t")
    )
    joined = per_topic.join(exact, per_topic["topics"].eqNullSafe(exact["_t"]), "left")
    users = F.when(F.col("estimate") <= EXACT_BELOW, F.coalesce("exact", F.lit(0))).otherwise(F.col("estimate"))
    return joined.select("topics", "group_count", users.cast("long").alias("users_count"), "events_count")


def approx_distinct_answerers(s: Staged) -> DataFrame:
    answers = event_answers(s.events).where(F.col("group_id").isNotNull() & F.col("user_id").isNotNull())
    per_group = answers.groupBy("group_id").agg(
        F.count("*").cast("long").alias("answer_rows"),
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"),
    ).select("group_id", "answer_rows", _estimate("sketch").alias("estimate"))
    small = per_group.where(F.col("estimate") <= EXACT_BELOW).select("group_id")
    exact = (
        answers.join(small, "group_id", "left_semi")
        .select("group_id", "user_id")
        .distinct()
        .groupBy("group_id")
        .agg(F.count("*").cast("long").alias("exact"))
    )
    answerers = F.when(F.col("estimate") <= EXACT_BELOW, F.col("exact")).otherwise(F.col("estimate"))
    return per_group.join(exact, "group_id", "left").select(
        "group_id", F.least(answerers, F.col("answer_rows")).cast("long").alias("answerers"), "answer_rows"
    )


def approx_response_time_quantiles(s: Staged) -> DataFrame:
    hours = (
        event_answers(s.events)
        .where(F.col("group_id").isNotNull())
        .select("group_id", whole_hours_between(F.col("created_at"), F.col("responded_at")).alias("h"))
        .where(F.col("h").isNotNull())
    )
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_group = hours.groupBy("group_id").agg(F.count("*").cast("long").alias("n_timed"), q.alias("q"))
    return per_group.select(
        "group_id",
        "n_timed",
        F.col("q")[0].cast("double").alias("p50_hours"),
        F.col("q")[1].cast("double").alias("p90_hours"),
        F.col("q")[2].cast("double").alias("p99_hours"),
    )


def minhash_signatures(edges: DataFrame, n_hashes: int) -> DataFrame:
    """(group_id, h0..h{n-1}): per group the minimum of each seeded hash over its members.

    Plain per-column minimums, so the aggregation combines map-side and a
    large group never collects its members.
    """
    hashes = [F.xxhash64(F.col("user_id"), F.lit(i)).alias(f"h{i}") for i in range(n_hashes)]
    return edges.select("group_id", *hashes).groupBy("group_id").agg(
        *[F.min(f"h{i}").alias(f"h{i}") for i in range(n_hashes)]
    )


def approx_group_jaccard(
    s: Staged, threshold: float = JACCARD_THRESHOLD, bands: int = BANDS, rows: int = ROWS_PER_BAND
) -> DataFrame:
    """Pairs of known groups with Jaccard similarity of member sets at least ``threshold``.

    Candidates are groups agreeing on all hashes of some band (MinHash LSH);
    with 40 bands of 3, a pair at J = 0.5 becomes a candidate with probability
    1 - (1 - 0.5^3)^40 > 0.99.  Every candidate's similarity is then computed
    exactly from the membership edges, so reported values carry no error.
    """
    known = s.groups.select("group_id").where(F.col("group_id").isNotNull())
    edges = membership_edges(s.users).join(known, "group_id", "left_semi")
    signatures = minhash_signatures(edges, bands * rows)
    buckets = signatures.select(
        "group_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.xxhash64(*[F.col(f"h{b * rows + j}") for j in range(rows)]).alias("bucket"),
                    )
                    for b in range(bands)
                ]
            )
        ).alias("lsh"),
    ).select("group_id", "lsh.band", "lsh.bucket")
    candidates = (
        buckets.alias("x")
        .join(buckets.alias("y"), ["band", "bucket"])
        .where(F.col("x.group_id") < F.col("y.group_id"))
        .select(F.col("x.group_id").alias("group_a"), F.col("y.group_id").alias("group_b"))
        .distinct()
    )
    sizes = edges.groupBy("group_id").agg(F.count("*").alias("n"))
    shared = (
        candidates.join(edges.withColumnRenamed("group_id", "group_a"), "group_a")
        .join(edges.withColumnRenamed("group_id", "group_b"), ["group_b", "user_id"], "left_semi")
        .groupBy("group_a", "group_b")
        .agg(F.count("*").alias("inter"))
    )
    scored = (
        shared.join(sizes.select(F.col("group_id").alias("group_a"), F.col("n").alias("na")), "group_a")
        .join(sizes.select(F.col("group_id").alias("group_b"), F.col("n").alias("nb")), "group_b")
        .select("group_a", "group_b", (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).alias("jaccard"))
    )
    return scored.where(F.col("jaccard") >= threshold).select("group_a", "group_b", "jaccard")


def sample_answers_per_group(s: Staged, k: int = SAMPLE_SIZE, seed: int = 7, salts: int = SAMPLE_SALTS) -> DataFrame:
    """Up to ``k`` answer rows per group, uniformly without replacement.

    Each row gets a random key and a group keeps its ``k`` smallest keys.  The
    choice is made in two rounds, first within (group, salt) and then within
    the group, so a huge group is cut down by many tasks before one task picks
    its final rows.
    """
    answers = event_answers(s.events).where(F.col("group_id").isNotNull())
    keyed = answers.select("group_id", "user_id", "responded_at", "response", F.rand(seed).alias("_key"))
    salted = keyed.withColumn("_salt", F.pmod(F.xxhash64("_key"), F.lit(salts)))
    first = Window.partitionBy("group_id", "_salt").orderBy("_key")
    kept = salted.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= k)
    final = Window.partitionBy("group_id").orderBy("_key")
    chosen = kept.withColumn("_rn", F.row_number().over(final)).where(F.col("_rn") <= k)
    return chosen.select("group_id", "user_id", "responded_at", "response")

