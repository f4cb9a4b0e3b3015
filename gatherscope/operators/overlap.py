"""Audience overlap between groups, from each user's set of groups.

Groups are numbered, rare ones first.  Each user sends the numbers of the
groups after a group to the task of that group, which counts its pairs, so
that a pair costs four bytes on its way and no task gets all pairs of a popular group.  The pairs of
a user in very many groups are made by many tasks, a block of groups against another at a time.  The cost is
the sum over users of their squared number of groups; capping it would change
the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.operators.running import row_number_within
from gatherscope.session import shuffle_partitions
from gatherscope.sources.tables import broadcast_if_small, stored

# Elements of one array that a task pairs by itself; longer arrays are cut into blocks of this size.
PAIR_BLOCK = 500
# Pairs that one task counts.
PAIRS_AT_ONCE = 3_000_000
# Groups looked up in memory; with more of them the pairs are shuffled to their groups.
MAX_BROADCAST_GROUPS = 1_000_000


def user_group_sets(users: DataFrame) -> DataFrame:
    """(user_id, groups): distinct non-NULL group ids of the user's memberships, sorted."""
    ids = F.transform(F.col("memberships"), lambda m: m["group_id"])
    groups = F.array_sort(F.array_distinct(F.filter(ids, lambda g: g.isNotNull())))
    return users.where(F.col("user_id").isNotNull()).select("user_id", groups.alias("groups")).where(
        F.array_size("groups") > 0
    )


def membership_edges(users: DataFrame) -> DataFrame:
    """Distinct (user_id, group_id) pairs of membership, join times ignored."""
    return user_group_sets(users).select("user_id", F.explode("groups").alias("group_id"))


def _blocks(df: DataFrame, array_col: str, block: int) -> DataFrame:
    """(left, right) parts of each row's array of distinct values, which together hold every two elements.

    Arrays longer than ``block`` are sorted and cut into blocks, and every two blocks
    are paired by the task that their hash names.
    """
    short = df.where(F.array_size(array_col) <= block).select(F.col(array_col).alias("left"), F.col(array_col).alias("right"))
    long = df.where(F.array_size(array_col) > block).select(F.array_sort(array_col).alias("all"))
    starts = F.sequence(F.lit(1), F.array_size("all"), F.lit(block))
    lefts = long.select("all", F.explode(starts).alias("at"))
    later = F.explode(F.sequence(F.col("at"), F.array_size("all"), F.lit(block))).alias("other")
    blocks = lefts.select("all", "at", later).select(
        F.slice("all", F.col("at"), block).alias("left"), F.slice("all", F.col("other"), block).alias("right")
    )
    # A fixed number of partitions, as these few small rows stand for much work.
    return short.unionByName(blocks.repartition(shuffle_partitions(df.sparkSession), F.xxhash64("left", "right")))


def pairs_within(df: DataFrame, array_col: str, first: str, second: str, block: int = PAIR_BLOCK) -> DataFrame:
    """(first, second) for every two elements first < second of each row's array of distinct values.

    Two plain generators and a filter, which stay inside generated code.
    """
    outer = _blocks(df, array_col, block).select("right", F.explode("left").alias(first))
    return outer.select(first, F.explode("right").alias(second)).where(F.col(first) < F.col(second))


def _numbered_pair_counts(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first, second, shared_users) of numbered groups, first < second, and the (group_id, number) of all groups with members."""
    memberships = membership_edges(users)
    sizes = memberships.groupBy("group_id").agg(F.count("*").alias("members"))
    numbers = row_number_within(sizes, [], ["members", "group_id"], "number").select("group_id", F.col("number").cast("int").alias("number"))
    numbers = broadcast_if_small(stored(numbers, "group-numbers"), MAX_BROADCAST_GROUPS)
    sets = memberships.join(numbers, "group_id").groupBy("user_id").agg(F.array_sort(F.collect_set("number")).alias("groups"))
    sets = stored(sets.where(F.size("groups") > 1).select("groups"), "group-sets")
    size = F.size("groups").cast("long")
    n_pairs = sets.agg(F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0))).first()[0]

    firsts = _blocks(sets, "groups", PAIR_BLOCK).select("right", F.explode("left").alias("first"))
    later = firsts.select("first", F.filter("right", lambda number: number > F.col("first")).alias("later")).where(F.size("later") > 0)
    tasks = max(shuffle_partitions(users.sparkSession), int(n_pairs // PAIRS_AT_ONCE) + 1)
    pairs = later.repartition(tasks, "first").select("first", F.explode("later").alias("second"))
    return pairs.groupBy("first", "second").agg(F.count("*").alias("shared_users")), numbers


def group_pair_counts(users: DataFrame) -> DataFrame:
    """(group_a, group_b, shared_users) for group_a < group_b sharing at least one user."""
    counts, numbers = _numbered_pair_counts(users)
    named = counts.join(numbers.toDF("one", "first"), "first").join(numbers.toDF("other", "second"), "second")
    return named.select(F.least("one", "other").alias("group_a"), F.greatest("one", "other").alias("group_b"), "shared_users")


def directed_pair_counts(users: DataFrame) -> DataFrame:
    """(group_id, other_group, shared_users) in both directions.

    The pairs are stored as numbers and in an order in which one group of each row repeats and the other is one of a few, so that what
    is looked up for the groups takes little room in tables stored from them, without sorting wide rows.
    """
    counts, numbers = _numbered_pair_counts(users)
    counts = stored(counts.sortWithinPartitions("second", "first"), "group-pairs")
    ways = counts.unionByName(counts.toDF("second", "first", "shared_users"))
    named = ways.join(numbers.toDF("group_id", "first"), "first").join(numbers.toDF("other_group", "second"), "second")
    return named.select("group_id", "other_group", "shared_users")


def placed_links(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(place, other, shared_users) in both directions, and the (group_id, place) of all groups with members.

    Places are whole numbers in the order of the ids, so that links can be ranked without carrying ids.
    """
    counts, numbers = _numbered_pair_counts(users)
    places = row_number_within(numbers, [], ["group_id"], "place").select("group_id", "number", F.col("place").cast("int"))
    places = stored(places, "group-places")
    looked_up = broadcast_if_small(places.select("number", "place"), MAX_BROADCAST_GROUPS)
    placed = counts.join(looked_up.toDF("first", "one"), "first").join(looked_up.toDF("second", "two"), "second")
    ways = [F.struct(F.col(a).alias("place"), F.col(b).alias("other")) for a, b in (("one", "two"), ("two", "one"))]
    return placed.select(F.inline(F.array(*ways)), "shared_users"), places.select("group_id", "place")


def most_similar(member_counts: DataFrame, users: DataFrame, most: int) -> DataFrame:
    """The rows of ``shared_members`` with most shared users of each group, ranked; ties go to smaller ids."""
    links, places = placed_links(users)
    order = Window.partitionBy("place").orderBy(F.col("shared_users").desc(), "other")
    ranked = links.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    named = ranked.join(places, "place").join(places.toDF("other_group", "other"), "other").join(member_counts, "group_id")
    return named.select("group_id", F.col("rank").cast("long"), "other_group", F.col("shared_users").cast("long"), _similarity())


def _similarity() -> Column:
    return (F.col("shared_users") * F.lit(100.0) / F.col("member_count")).alias("similarity_percentage")


def shared_members(member_counts: DataFrame, users: DataFrame) -> DataFrame:
    """Ordered pairs of groups sharing members; the first group must be known.

    ``member_counts`` is (group_id, member_count) over the known groups.
    """
    directed = directed_pair_counts(users)
    joined = directed.join(broadcast_if_small(member_counts, MAX_BROADCAST_GROUPS), "group_id", "inner")
    return joined.select(
        "group_id",
        F.col("member_count").cast("long"),
        "other_group",
        F.col("shared_users").cast("long"),
        _similarity(),
    )


def known_group_edges(groups: DataFrame, users: DataFrame) -> DataFrame:
    """Undirected (group_a < group_b, shared_users) edges between known groups."""
    known = broadcast_if_small(groups.select(F.col("group_id")).where(F.col("group_id").isNotNull()), MAX_BROADCAST_GROUPS)
    pairs = group_pair_counts(users)
    return pairs.join(known.withColumnRenamed("group_id", "group_a"), "group_a", "left_semi").join(
        known.withColumnRenamed("group_id", "group_b"), "group_b", "left_semi"
    ).select("group_a", "group_b", "shared_users")
