"""Link embedding vectors of nearly equal direction, by NN-descent.

Every vector keeps a short list of its nearest neighbours.  Lists start from
random projections and improve by joining neighbours of neighbours: vectors that
meet in the list of a third are compared with each other.  Lists are short and only
guide the search: whatever is compared and linked is noted as connected, also where
lists are full of closer vectors.  An audit compares some
vectors with all others and asks for further rounds while links are missing.
In the end, the vectors of each connected group are compared in blocks to count their links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.near import per_group
from gatherscope.llm.shared import broadcast_if_small, stored
from gatherscope.operators.graph import connected_components

LIST = 10
BITS = 30
#: Chance that two vectors with a cosine right at the threshold meet in one turn of projections.
MEETING = 0.999
MAX_BROADCAST_PARTS = 100_000
BLOCK = 256
AUDITED = 200
LEAST_RECALL = 0.98
#: A row without a cosine says that the two are connected by links.
PAIRS = "vec_id long, neighbour long, cosine double"


def _units(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, part and embedding of vectors that can have links.

    Vectors of one part have equal labels and lengths.  Those without an id or a label, zero vectors, and those that are null or hold
    null or non-finite values are left out; of rows that repeat a vec_id, one is taken.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound & F.exists(value, lambda x: x != 0))
    part = F.xxhash64("label", F.size("embedding"))
    return found.select("vec_id", part.alias("part"), "embedding").dropDuplicates(["vec_id"])


def connected_in_block(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Each id that is connected to a smaller one over the links in the matrix ``linked``, with the smallest such id."""
    free, pairs = linked.any(axis=1), []
    for first in np.argsort(ids):
        if free[first]:
            free[first] = False
            reached = [first]
            for at in reached:
                new = np.flatnonzero(linked[at] & free)
                free[new] = False
                reached.extend(new)
            pairs.extend((ids[at], ids[first]) for at in reached[1:])
    return pairs


def nearest_in_block(block: pd.DataFrame, size: int, threshold: float) -> pd.DataFrame:
    """The ``size`` nearest vectors of the block for each of its vectors, where they beat its list so far (``worst``).

    Rows without a cosine follow, for all vectors that links in the block connect.
    """
    if len(block) < 2:
        return pd.DataFrame({"vec_id": [], "neighbour": [], "cosine": []})
    ids, units = block["vec_id"].to_numpy(), _units(block["embedding"])
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    size = min(size, len(ids) - 1)
    best = np.argpartition(-cosines, size - 1, axis=1)[:, :size]
    found = np.take_along_axis(cosines, best, axis=1)
    good = found > block["worst"].to_numpy()[:, None]
    near = pd.DataFrame({"vec_id": np.repeat(ids, good.sum(axis=1)), "neighbour": ids[best[good]], "cosine": found[good]})
    pairs = connected_in_block(ids, cosines >= threshold)
    if not pairs:
        return near
    members, firsts = np.array(pairs).T
    return pd.concat([near, pd.DataFrame({"vec_id": members, "neighbour": firsts, "cosine": np.nan})])


def _in_blocks(rows: DataFrame, vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """Compare the vectors that share a ``meeting``; large meetings are first split at random into blocks."""
    large = rows.groupBy("meeting").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    split = rows.join(large, "meeting", "left").select(
        F.xxhash64("meeting", F.pmod(F.xxhash64("vec_id", "meeting"), F.coalesce("blocks", F.lit(1)))).alias("meeting"), "vec_id", "worst"
    )
    full = split.join(vectors.select("vec_id", "embedding"), "vec_id").repartition("meeting").sortWithinPartitions("meeting")
    return full.mapInPandas(per_group(lambda block: nearest_in_block(block, size, threshold), "meeting"), PAIRS)


def _projected(vectors: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Meetings of vectors that lie on the same sides of random planes, as many planes as leave about a hundred together.

    The more planes a part needs, the more tables of them it gets, so that linked vectors meet in one of them with the chance ``MEETING``.
    """

    def sides(embeddings: pd.Series, tables: pd.Series) -> pd.Series:
        planes: dict[tuple[int, int], np.ndarray] = {}
        codes = []
        for vector, n in zip(embeddings, tables, strict=True):
            if (len(vector), n) not in planes:
                planes[len(vector), n] = np.random.default_rng([turn, len(vector)]).standard_normal((n * BITS, len(vector)))
            side = (planes[len(vector), n] @ np.asarray(vector, dtype=np.float64) > 0).reshape(n, BITS)
            codes.append(side @ (1 << np.arange(BITS)))
        return pd.Series(codes)

    planes = F.greatest(F.lit(0), F.least(F.lit(BITS), F.ceil(F.log2(F.count("*") / 100)))).cast("int")
    together = F.pow(F.lit(1 - math.acos(min(threshold, 1.0)) / math.pi), F.col("planes"))
    tables = F.when(together < 1, F.ceil(math.log(1 - MEETING) / F.log(1 - together))).otherwise(1).cast("int")
    parts = vectors.groupBy("part").agg(planes.alias("planes")).withColumn("tables", tables)
    placed = vectors.join(broadcast_if_small(parts, MAX_BROADCAST_PARTS), "part")
    coded = placed.select("vec_id", "part", "planes", F.posexplode(F.pandas_udf(sides, "array<long>")("embedding", "tables")).alias("table", "code"))
    meeting = F.xxhash64("part", "table", F.expr("code % shiftleft(1L, planes)"), F.lit(turn))
    return coded.select(meeting.alias("meeting"), "vec_id", F.lit(-2.0).alias("worst"))


def _neighbours_of_neighbours(lists: DataFrame) -> DataFrame:
    """Every vector is the meeting place of itself, its neighbours, and the vectors that it is a neighbour of."""
    ranked = lists.select("vec_id", F.explode("near").alias("near"))
    worst = lists.select("vec_id", F.when(F.size("near") < LIST, -2.0).otherwise(F.element_at("near", -1)["cosine"]).alias("worst"))
    forward = ranked.select(F.col("vec_id").alias("meeting"), F.col("near.neighbour").alias("vec_id"))
    backward = ranked.select(F.col("near.neighbour").alias("meeting"), "vec_id")
    own = lists.select(F.col("vec_id").alias("meeting"), "vec_id")
    return forward.unionByName(backward).unionByName(own).distinct().join(worst, "vec_id")


def _merged(lists: DataFrame | None, found: DataFrame) -> DataFrame:
    """vec_id, its nearest neighbours (near), and vectors that it is connected to (connected)."""
    if lists is not None:
        found = found.unionByName(lists.select("vec_id", F.explode("near").alias("near")).select("vec_id", "near.neighbour", "near.cosine"))
        found = found.unionByName(lists.select("vec_id", F.explode("connected").alias("neighbour"), F.lit(None).cast("double").alias("cosine")))
    best = found.groupBy("vec_id", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.bool_or(F.col("cosine").isNull()).alias("connected")
    )
    near = F.collect_list(F.when(F.col("cosine").isNotNull(), F.struct("cosine", "neighbour")))
    merged = best.groupBy("vec_id").agg(
        F.slice(F.sort_array(near, asc=False), 1, LIST).alias("near"),
        F.collect_list(F.when(F.col("connected"), F.col("neighbour"))).alias("connected"),
    )
    return stored(merged, "neighbour-lists")


def audit(vectors: DataFrame, components: DataFrame, threshold: float) -> float:
    """Share of the links of about ``AUDITED`` vectors whose ends are already in one component, which is where links are counted.

    It is averaged over each vector's links, then over the vectors of a component, and then over components, so that a large group
    does not hide what small ones lack.
    """
    share = AUDITED / max(vectors.count(), 1)
    queries = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(4 * AUDITED).toPandas()
    groups = {key: (rows["vec_id"].to_numpy(), _units(rows["embedding"])) for key, rows in queries.groupby("part")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby("part"):
                if key in groups:
                    ids, units = groups[key]
                    at, of = np.nonzero(_units(rows["embedding"]) @ units.T >= threshold)
                    yield pd.DataFrame({"vec_id": rows["vec_id"].to_numpy()[at], "query": ids[of]})

    true = vectors.mapInPandas(compare, "vec_id long, query long").where("vec_id != query")
    true = true.join(components.withColumnRenamed("id", "vec_id"), "vec_id")
    true = true.join(components.select(F.col("id").alias("query"), F.col("component").alias("other")), "query")
    of_vector = true.groupBy("query", "other").agg(F.avg((F.col("component") == F.col("other")).cast("double")).alias("recall"))
    recall = of_vector.groupBy("other").agg(F.avg("recall").alias("recall")).agg(F.avg("recall")).first()[0]
    return 1.0 if recall is None else recall


def _counted_in_blocks(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """vec_id and n_links among all vectors of its component, for the components in ``groups`` (id, component).

    Large components are split into blocks, each compared with each; small ones share a block.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    member = groups.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    shared = F.pmod(F.xxhash64("component"), F.lit(groups.count() // BLOCK + 1))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = member.select("*", F.when(F.col("blocks") > 1, F.col("component")).otherwise(shared).alias("place"), every.alias("other"))
    sides = [
        rows.select(F.xxhash64("place", F.col("blocks") > 1, a, b).alias("block"), "component", F.col("id").alias("vec_id"), F.lit(asks).alias("asks"))
        for a, b, asks in (("own", "other", True), ("other", "own", False))
    ]

    def count(block: pd.DataFrame) -> pd.DataFrame:
        units, asks, component = _units(block["embedding"]), block["asks"].to_numpy(), block["component"].to_numpy()
        links = (units[asks] @ units[~asks].T >= threshold) & (component[asks][:, None] == component[~asks])
        return pd.DataFrame({"vec_id": block["vec_id"].to_numpy()[asks], "n": links.sum(axis=1)})

    full = sides[0].unionByName(sides[1]).join(vectors.select("vec_id", "embedding"), "vec_id")
    full = full.withColumn("meeting", F.xxhash64("block", F.size("embedding"))).drop("block")
    full = full.repartition("meeting").sortWithinPartitions("meeting")
    counts = full.mapInPandas(per_group(count, "meeting"), "vec_id long, n long")
    return counts.groupBy("vec_id").agg((F.sum("n") - 1).alias("n_links"))


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine, in double precision, is at least ``threshold``.
    component_id is the smallest vec_id reachable over links, and kept marks the vector that has it.  Vectors
    that ``usable`` leaves out have no links.
    """
    sound = stored(usable(vectors), "vectors")
    nodes = sound.select(F.col("vec_id").alias("id"))
    lists, turn, recall = None, 0, 0.0
    while recall < LEAST_RECALL:
        lists = _merged(lists, _in_blocks(_projected(sound, turn, threshold), sound, LIST, threshold))
        lists = _merged(lists, _in_blocks(_neighbours_of_neighbours(lists), sound, LIST // 2, threshold))
        links = lists.select(F.col("vec_id").alias("src"), F.explode("connected").alias("dst"))
        ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
        found = connected_components(ends, links)
        components = nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        recall = audit(sound, components, threshold)
        turn += 1
    result = found.withColumnRenamed("id", "vec_id").join(_counted_in_blocks(sound, found, threshold), "vec_id")
    return vectors.select("vec_id").join(result, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
