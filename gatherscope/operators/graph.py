"""Iterative graph algorithms over edge DataFrames.

Each round is a join of the edge list with the current node values and an
aggregation per node; partial aggregation keeps a high-degree node from
landing in one task.  Each round is stored in the session's
checkpoint folder, so that its shuffle files can go and Spark knows how small the node values are, and convergence is checked with one small
aggregate per check, so only a flag or a number reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.session import shuffle_partitions
from gatherscope.sources.tables import broadcast_if_small, stored

CHECK_EVERY = 5
# Best linked nodes of a component whose surroundings are counted as a whole.
HUBS = 8
# Nodes looked up in memory.
MAX_BROADCAST_NODES = 1_000_000


def _cut(df: DataFrame) -> DataFrame:
    return stored(df, "graph")


def symmetric(edges: DataFrame) -> DataFrame:
    """(src, dst) in both directions from undirected (src, dst) edges."""
    return edges.select(F.inline(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each node.

    ``nodes`` has column ``id``; ``edges`` has undirected ``src``, ``dst``.
    Min-label propagation until nothing changes, with a pointer-jumping step
    each round (a node takes its label's label) so long chains converge in far
    fewer rounds.  The edges are stored once, before the first round.
    """
    both = _cut(symmetric(edges).distinct())
    labels = _cut(nodes.select("id", F.col("id").alias("label")))
    while True:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.min("label").alias("offer")
        )
        moved = labels.join(offered.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        targets = moved.select(F.col("id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = _cut(
            moved.join(targets, "label", "left").select(
                "id", "old", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
            )
        )
        labels = jumped.select("id", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("id", F.col("label").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """(id, score) for the weighted directed graph ``edges`` (src, dst, weight).

    Mass of nodes without outgoing edges is spread evenly over all nodes.
    Iterates until the summed absolute change of a round falls below ``tol``.
    """
    nodes, edges = _cut(nodes), _cut(edges)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    shares = _cut(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    )
    dangling = _cut(nodes.join(out_weight.withColumnRenamed("src", "id"), "id", "left_anti").select("id"))
    scores = _cut(nodes.select("id", F.lit(1.0 / n).alias("score")))
    base = (1.0 - damping) / n
    previous = scores
    for round_ in count(1):
        dangling_mass = scores.join(dangling, "id").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("d"))
        flow = shares.join(scores.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("share") * F.col("score")).alias("inflow")
        )
        scores = (
            nodes.join(flow.withColumnRenamed("dst", "id"), "id", "left")
            .crossJoin(F.broadcast(dangling_mass))
            .select(
                "id",
                (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("d") / n)).alias("score"),
            )
        )
        # Each round reads the scores twice, so the plan would double per round without a cut.
        scores = _cut(scores)
        if round_ % CHECK_EVERY == 0:
            delta = (
                scores.join(previous.withColumnRenamed("score", "old"), "id")
                .agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"))
                .first()["delta"]
            )
            if delta is not None and delta < tol * CHECK_EVERY:
                break
            previous = scores
    return scores


def shared_member_pagerank(nodes: DataFrame, memberships: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """(id, score) as ``pagerank`` gives for nodes linked by their numbers of shared members, without making these links.

    ``memberships`` holds distinct (member, id) of nodes.  In each round a node hands every member its score, divided by
    its total weight, and a member passes on to each of its nodes what the others handed in.
    """
    spark = nodes.sparkSession
    by_member = Window.partitionBy("member")
    nodes, n_tasks = _cut(nodes), shuffle_partitions(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    links = memberships.withColumn("others", F.count("*").over(by_member) - 1).where("others > 0")
    weights = _cut(links.groupBy("id").agg(F.sum("others").alias("weight")))
    # Kept by member, so that no round shuffles the memberships again.
    links = links.select("member", "id").repartition(n_tasks, "member").sortWithinPartitions("member").persist()
    scores = _cut(nodes.join(weights, "id", "left").select("id", "weight", F.lit(1.0 / n).alias("score")))
    while True:
        dangling = scores.where("weight is null").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("d"))
        handed = scores.where("weight is not null").select("id", (F.col("score") / F.col("weight")).alias("part"))
        passed = links.join(handed, "id").select("id", (F.sum("part").over(by_member) - F.col("part")).alias("part"))
        flow = passed.groupBy("id").agg(F.sum("part").alias("inflow"))
        score = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.col("d") / n)
        moved = scores.join(flow, "id", "left").crossJoin(F.broadcast(dangling))
        moved = _cut(moved.select("id", "weight", score.alias("score"), F.abs(score - F.col("score")).alias("change")))
        scores = moved.drop("change")
        if moved.agg(F.sum("change")).first()[0] < tol:
            links.unpersist()
            return scores.select("id", "score")


def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, degree, core_number) for the undirected simple graph ``edges`` (src, dst).

    Every node starts at its degree and repeatedly lowers its value to the
    h-index of its neighbours' values; the fixed point is the core number.
    The h-index is taken from per-(node, value) counts, so a hub never gathers
    its neighbour list in one place.
    """
    both = _cut(symmetric(edges).distinct())
    degree = both.groupBy("src").agg(F.count("*").alias("degree")).withColumnRenamed("src", "id")
    values = _cut(
        nodes.join(degree, "id", "left").select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("value"))
    )
    while True:
        offered = (
            both.join(values.withColumnRenamed("id", "src"), "src")
            .groupBy("dst", "value")
            .agg(F.count("*").alias("n"))
        )
        at_least = Window.partitionBy("dst").orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, 0)
        h_index = (
            offered.withColumn("n_at_least", F.sum("n").over(at_least))
            .groupBy("dst")
            .agg(F.max(F.least("value", "n_at_least")).alias("h"))
        )
        lowered = values.join(h_index.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.least("value", F.coalesce("h", F.lit(0))).cast("long").alias("value")
        )
        lowered = _cut(lowered)
        changed = lowered.join(values.withColumnRenamed("value", "old"), "id").where(F.col("value") != F.col("old"))
        values = lowered
        if changed.isEmpty():
            break
    return nodes.join(degree, "id", "left").join(values, "id").select(
        "id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"), F.col("value").alias("core_number")
    )


def _hub_sets(both: DataFrame, components: DataFrame) -> DataFrame:
    """(id, component, hubs): which of the ``HUBS`` best linked nodes of its component each node is or is linked to, as bits."""
    degree = both.groupBy("src").agg(F.count("*").alias("degree")).withColumnRenamed("src", "id")
    order = Window.partitionBy("component").orderBy(F.col("degree").desc(), "id")
    ranked = components.join(degree, "id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUBS)
    hubs = _cut(ranked.select(F.col("id").alias("dst"), F.expr("shiftleft(1, place - 1)").alias("bit")))
    near = both.join(hubs, "dst").select(F.col("src").alias("id"), "bit").unionByName(hubs.withColumnRenamed("dst", "id"))
    sets = near.groupBy("id").agg(F.bit_or("bit").alias("hubs"))
    linked = components.join(degree.select("id"), "id").join(sets, "id", "left")
    return linked.select("id", "component", F.coalesce("hubs", F.lit(0)).alias("hubs"))


def _reached_without_hubs(both: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, others): how many nodes each node reaches within two links though no hub is next to both."""
    members = both.unionByName(sets.select(F.col("id").alias("src"), F.col("id").alias("dst"))).select(F.col("src").alias("middle"), F.col("dst").alias("id"))
    around = members.join(broadcast_if_small(sets.select("id", "hubs"), MAX_BROADCAST_NODES), "id")
    alike = around.repartition(shuffle_partitions(both.sparkSession), "middle").groupBy("middle", "hubs").agg(F.collect_list("id").alias("ids"))
    alike = _cut(alike)
    apart = alike.toDF("middle", "hubs", "lefts").join(alike.toDF("middle", "other_hubs", "rights"), "middle").where("hubs <= other_hubs and hubs & other_hubs = 0")
    pairs = apart.select("hubs", "other_hubs", "rights", F.explode("lefts").alias("a")).select("hubs", "other_hubs", "a", F.explode("rights").alias("b"))
    pairs = _cut(pairs.where("hubs < other_hubs or a < b").select("a", "b").distinct())
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    return ends.groupBy("id").agg(F.count("*").alias("others"))


def two_hop_counts(nodes: DataFrame, edges: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """(id, one_hop, two_hop): neighbours, and distinct nodes within two links (excluding the node).

    All nodes next to one hub reach each other, so they are counted by the set of hubs they are next to.  Only pairs without a
    common hub are looked for one by one.  ``components`` (id, component), as ``connected_components`` gives them, are computed if missing.
    """
    both = _cut(symmetric(edges).where("src != dst").distinct())
    components = connected_components(nodes, edges) if components is None else components
    sets = _cut(_hub_sets(both, components))
    sizes = _cut(sets.groupBy("component", "hubs").agg(F.count("*").alias("n")))
    met = sizes.select("component", "hubs").join(sizes.toDF("component", "other_hubs", "n"), "component").where("hubs & other_hubs != 0")
    met = met.groupBy("component", "hubs").agg((F.sum("n") - 1).alias("by_hub"))
    one = both.groupBy("src").agg(F.count("*").alias("one_hop")).withColumnRenamed("src", "id")
    reached = sets.join(met, ["component", "hubs"], "left").join(_reached_without_hubs(both, sets), "id", "left")
    two = reached.select("id", (F.coalesce("by_hub", F.lit(0)) + F.coalesce("others", F.lit(0))).alias("two_hop"))
    return nodes.join(one, "id", "left").join(two, "id", "left").select(
        "id",
        F.coalesce("one_hop", F.lit(0)).cast("long").alias("one_hop"),
        F.coalesce("two_hop", F.lit(0)).cast("long").alias("two_hop"),
    )


def bipartite_label_propagation(edges: DataFrame) -> DataFrame:
    """(left, right) edges -> (side, id, label) communities by label propagation.

    Sides update in turn (left from right, then right from left), which avoids
    the oscillation synchronous propagation shows on bipartite graphs.  A node
    takes the most frequent label among its neighbours, the smallest on ties,
    until no label changes.
    """
    edges = _cut(edges)
    left = edges.select(F.col("left").alias("id")).distinct()
    right_labels = _cut(edges.select(F.col("right").alias("id")).distinct().select("id", F.col("id").alias("label")))
    left_labels = None

    def adopt(side_edges: DataFrame, labels: DataFrame) -> DataFrame:
        votes = side_edges.join(labels.withColumnRenamed("id", "nbr"), "nbr").groupBy("id", "label").agg(
            F.count("*").alias("votes")
        )
        return votes.groupBy("id").agg(F.min_by("label", F.struct(-F.col("votes"), F.col("label"))).alias("label"))

    from_right = edges.select(F.col("left").alias("id"), F.col("right").alias("nbr"))
    from_left = edges.select(F.col("right").alias("id"), F.col("left").alias("nbr"))
    while True:
        new_left = _cut(adopt(from_right, right_labels))
        new_right = _cut(adopt(from_left, new_left))
        stable = left_labels is not None and (
            new_right.join(right_labels.withColumnRenamed("label", "old"), "id")
            .where(F.col("label") != F.col("old"))
            .isEmpty()
        )
        left_labels, right_labels = new_left, new_right
        if stable:
            break
    left_out = left.join(left_labels, "id", "left").select(F.lit("left").alias("side"), "id", "label")
    right_out = right_labels.select(F.lit("right").alias("side"), "id", "label")
    return left_out.unionByName(right_out)
