"""Group documents whose word shingles nearly coincide.

Equal shingle sets form classes, of which one document stands for all.  Each
gets a signature of minimum hashes, and is posted under its (coordinate, value)
pairs.  Similar documents share most of their pairs, so it is enough to
meet under the rarest ones: if two must share t of k pairs, they meet within
their k-t+1 rarest, and common passages never bring documents together.  A list
of postings is linked in two steps that keep the work in proportion to its length:
all documents are compared with the first one, and then only those that are not yet connected
with the others.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import stored, use_small_batches
from gatherscope.operators.graph import connected_components

SHINGLE = 5
COORDINATES = 32
#: Two sets of similarity 0.75 share fewer coordinates than this about once in 100,000 cases.
LEAST_SHARED = 13
BLOCK = 500


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; of the whole text if it has fewer words, but any.

    Words are separated by ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - width + 1)
    total = np.full(runs, min(width, len(words)), dtype=np.uint64)
    for at in range(min(width, len(words))):
        total = (total ^ codes[at : at + runs]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(total.view(np.int64))


def signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each factor, the least upper half of its products with the hashes."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 2048):
        low = np.minimum(low, (factors[:, None] * hashes[None, at : at + 2048].view(np.uint64)).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and signature of every text."""
    use_small_batches(docs.sparkSession)

    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        factors = np.random.default_rng(5).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for texts in batches:
            sets = [shingles(text) for text in texts]
            yield pd.DataFrame(
                {
                    "n_shingles": [len(found) for found in sets],
                    "set_key": [xxhash.xxh3_128_digest(found.tobytes()) for found in sets],
                    "signature": [signature(found, factors) for found in sets],
                }
            )

    made = F.pandas_udf(sketched, "n_shingles long, set_key binary, signature array<int>")
    return docs.select("doc_id", made("text").alias("made")).select("doc_id", "made.*")


def postings(classes: DataFrame) -> DataFrame:
    """(token, doc_id): each document under the rarest of its signature's coordinate values that others have too."""
    posted = classes.select("doc_id", F.posexplode("signature").alias("at", "value"))
    posted = posted.select("doc_id", F.xxhash64("at", "value").alias("token"))
    frequent = posted.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    shared = posted.join(frequent, "token").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("tokens"))
    enough = shared.where(F.size("tokens") >= LEAST_SHARED)
    prefix = F.slice("tokens", 1, F.size("tokens") - LEAST_SHARED + 1)
    return enough.select(F.explode(prefix["token"]).alias("token"), "doc_id").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """Those (src, dst) pairs whose full sets are similar enough."""
    small = sets.select(F.col("doc_id").alias("src"), F.col("signature").alias("a"), F.size("hashes").alias("n"))
    other = small.select(F.col("src").alias("dst"), F.col("a").alias("b"), F.col("n").alias("m"))
    equal = F.size(F.filter(F.zip_with("a", "b", lambda x, y: x == y), lambda same: same))
    likely = pairs.join(small, "src").join(other, "dst")
    likely = likely.where((F.least("n", "m") >= share * F.greatest("n", "m")) & (equal >= LEAST_SHARED)).select("src", "dst").distinct()
    full = likely.join(sets.select(F.col("doc_id").alias("src"), F.col("hashes").alias("a")), "src")
    full = full.join(sets.select(F.col("doc_id").alias("dst"), F.col("hashes").alias("b")), "dst")
    both = F.size(F.array_intersect("a", "b"))
    return full.where(both >= share * (F.size("a") + F.size("b") - both)).select("src", "dst")


def per_group(process: Callable[[pd.DataFrame], pd.DataFrame], key: str) -> Callable:
    """Apply ``process`` to each run of rows with equal ``key``, also where a run spans batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                if held and held[-1][key].iloc[-1] != keys[begin]:
                    yield process(pd.concat(held, ignore_index=True))
                    held = []
                held.append(batch.iloc[begin:end])
        if held:
            yield process(pd.concat(held, ignore_index=True))

    return run


def link_block(block: pd.DataFrame, share: float) -> pd.DataFrame:
    """Links that connect the components of one block: ``loose`` rows are compared with all rows of other components.

    Rows are doc_id, component, loose, signature and hashes.  Once two components are linked, they count as one.
    """
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    ids, components = block["doc_id"].to_numpy(), block["component"].to_numpy()
    marks, hashes = np.stack(block["signature"]), block["hashes"].to_numpy()
    sizes = np.array([len(found) for found in hashes])
    links = []
    for i in np.flatnonzero(block["loose"].to_numpy()):
        equal = (marks == marks[i]).sum(axis=1)
        near = (equal >= LEAST_SHARED) & (components != components[i]) & (np.minimum(sizes, sizes[i]) >= share * np.maximum(sizes, sizes[i]))
        for j in np.flatnonzero(near)[np.argsort(-equal[near], kind="stable")]:
            a, b = root(components[i]), root(components[j])
            if a == b:
                continue
            at = np.minimum(np.searchsorted(hashes[i], hashes[j]), sizes[i] - 1)
            both = int((hashes[i][at] == hashes[j]).sum())
            if both >= share * (sizes[i] + sizes[j] - both):
                links.append((ids[i], ids[j]))
                parent[max(a, b)] = min(a, b)
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def _remaining(posted: DataFrame, components: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """Links between components that still meet in a list of postings.

    In each such list, the documents outside its largest component are compared with all others, in blocks.
    """
    member = posted.join(components.withColumnRenamed("id", "doc_id"), "doc_id")
    parts = member.groupBy("token", "component").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("parts")
    )
    parts = parts.where("parts > 1 and n > 2").select("token", "largest", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    member = member.join(parts, "token").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    outside = F.col("component") != F.col("largest")
    busy = member.where(outside).select("token", F.col("own").alias("row")).distinct()
    loose = member.where(outside).select(
        "token", F.col("own").alias("row"), F.explode(every).alias("column"), "doc_id", "component", F.lit(True).alias("loose")
    )
    others = member.join(busy, "token").select("token", "row", F.col("own").alias("column"), "doc_id", "component", F.lit(False).alias("loose"))
    rows = loose.unionByName(others).select(F.xxhash64("token", "row", "column").alias("block"), "doc_id", "component", "loose")
    rows = rows.groupBy("block", "doc_id", "component").agg(F.max("loose").alias("loose"))
    full = rows.join(sets, "doc_id").repartition("block").sortWithinPartitions("block")
    return full.mapInPandas(per_group(lambda block: link_block(block, share), "block"), "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, share: float = 0.75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets share ``share`` of their union.  component_id is the smallest doc_id
    reachable over links, and kept marks the document that has it.  Texts that are null or have no word are linked with nothing.
    Rows that repeat a doc_id are each judged by their own text.
    """
    sketches = stored(sketch(docs), "sketches")
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    first = worded.groupBy("set_key").agg(F.min("doc_id").alias("first_doc"))
    classes = worded.join(first.select("set_key", F.col("first_doc").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    posted = stored(postings(classes), "postings")
    wanted = posted.select("doc_id").distinct()

    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(text) for text in texts])

    sets = docs.join(wanted, "doc_id", "left_semi").select("doc_id", F.pandas_udf(hashes, "array<long>")("text").alias("hashes"))
    marks = classes.join(wanted, "doc_id", "left_semi").select("doc_id", "signature").dropDuplicates(["doc_id"])
    sets = stored(sets.where(F.size("hashes") > 0).join(marks, "doc_id"), "shingle-sets")

    hubs = posted.groupBy("token").agg(F.min("doc_id").alias("dst")).join(posted, "token")
    pairs = hubs.where("doc_id != dst").select(F.col("doc_id").alias("src"), "dst").distinct()
    links = stored(_confirmed(pairs, sets, share), "links")
    components = connected_components(wanted.withColumnRenamed("doc_id", "id"), links)
    more = stored(_remaining(posted, components, sets, share), "more-links")
    if not more.isEmpty():
        components = connected_components(wanted.withColumnRenamed("doc_id", "id"), links.unionByName(more))
    groups = first.join(components.withColumnRenamed("id", "first_doc"), "first_doc", "left").select(
        F.col("set_key").alias("of_key"), F.coalesce("component", "first_doc").alias("component")
    )
    alone = F.col("n_shingles") == 0
    return sketches.join(groups, (F.col("set_key") == F.col("of_key")) & ~alone, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def keep_one_of_each(docs: DataFrame, share: float = 0.75) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near duplicates: the smallest doc_id of each group stays.

    Rows that repeat a doc_id with another text are documents of their own; of those that repeat both, one stays.
    """
    names, row_key = docs.columns, F.when(docs["doc_id"].isNotNull(), F.xxhash64(docs["doc_id"], docs["text"]))
    # The rows travel as one column, so that their names can't clash with those used here.
    docs = docs.select(F.struct(*names).alias("row"), "doc_id", "text", row_key.alias("row_key"))
    groups = near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text"), share)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    rows = docs.groupBy("row_key").agg(F.min("doc_id").alias("of_doc"), F.count("*").alias("copies"))
    members = stored(groups.join(rows, "row_key"), "near-groups")
    keepers = members.groupBy("component_id").agg(F.min(F.struct("of_doc", "row_key")).alias("keeper"))
    dropped = members.join(keepers, "component_id").where(F.col("row_key") != F.col("keeper.row_key")).select("row_key")
    rest = docs.join(dropped, "row_key", "left_anti")
    repeated = members.where("copies > 1").select("row_key")
    if repeated.isEmpty():
        return rest.select("row.*")
    once = rest.join(repeated, "row_key", "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, "row_key", "left_anti").unionByName(once).select("row.*")
