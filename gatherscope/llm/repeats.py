"""Remove passages that an earlier document holds, found with run-length compressed indexes.

Every string of ``length`` bytes has an anchor: of the 16-byte strings in it, the one with the smallest hash.
Equal strings have equal anchors, so only stretches of text around anchors that several
documents share need to meet.  Equal stretches count as one, with its smallest doc_id.  Those that differ but share an anchor go into an index: the Burrows-Wheeler
transform of their text, kept as runs of equal letters with the text positions of each run's ends.  Each stretch is then read backwards
through the index, which gives the longest match at every byte; long matches with earlier documents are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import broadcast_if_small, gathered, passes, sieve, stored, use_small_batches

LENGTH = 50
ANCHOR = 16
#: Strings in one stretch; more in a row with one anchor, as in periodic text, are cut into several stretches.
MOST_STRINGS = 64
STRETCHES_AT_ONCE = 30_000
MAX_BROADCAST_TEXTS = 500_000
#: Ends a stretch in an index; no UTF-8 text contains this byte.
END = b"\xff"
PADDING = 256


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of ``data``: the hash of each one's anchor, where it starts, and how many strings of ``length`` bytes it holds."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = eight[: len(data) - ANCHOR + 1] * np.uint64(0x9E3779B97F4A7C15)
    hashes = ((hashes ^ (hashes >> np.uint64(29))) + eight[8:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(32)
    least, reach, wanted = hashes, 1, length - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    strings = np.diff(np.append(first, len(least)))
    pieces = -(-strings // MOST_STRINGS)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(first, pieces) + piece * MOST_STRINGS
    return least[starts], starts, np.minimum(np.repeat(strings, pieces) - piece * MOST_STRINGS, MOST_STRINGS)


class RunIndex:
    """A run-length compressed index over stretches of text, each of one document."""

    def __init__(self, stretches: list[bytes], docs: np.ndarray, length: int = LENGTH):
        data = END.join(stretches) + END
        n = len(data)
        padded = data + bytes(PADDING)
        self.eight = np.ndarray((n + PADDING - 7,), "<u8", padded, strides=(1,))
        letters = np.frombuffer(data, np.uint8)

        # Suffixes are sorted by their first 8 bytes, then 16, and so on until all differ.
        keys, depth, levels = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64), 8, []
        while True:
            order = np.argsort(keys)
            ordered = keys[order]
            ranks = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            rank = np.empty(n, np.uint64)
            rank[order] = ranks + 1
            if depth <= length:
                levels = [depth, rank]
            if ranks[-1] == n - 1 and depth * 2 > length:
                break
            later = np.zeros(n, np.uint64)
            later[: max(n - depth, 0)] = rank[depth:]
            keys, depth = rank << np.uint64(32) | later, depth * 2

        # Strings of ``length`` bytes, numbered in the order of the suffixes that start with them, and the smallest document of each.
        known, rank = levels
        tail = np.zeros(n, np.uint64)
        tail[: max(n - length + known, 0)] = rank[length - known :]
        new = np.append(True, (rank[order[1:]] != rank[order[:-1]]) | (tail[order[1:]] != tail[order[:-1]]))
        of_byte = np.repeat(docs, [len(stretch) + 1 for stretch in stretches])
        self.strings = np.flatnonzero(new)
        self.earliest = np.minimum.reduceat(of_byte[order], self.strings)

        transform = letters[order - 1]
        self.heads = np.flatnonzero(np.append(True, transform[1:] != transform[:-1]))
        self.tails = np.append(self.heads[1:], n) - 1
        self.letters = transform[self.heads].astype(np.int64)
        self.at_head, self.at_tail = order[self.heads], order[self.tails]
        by_letter = np.argsort(self.letters, kind="stable")
        sizes = (self.tails - self.heads + 1)[by_letter]
        # A row whose letter is prepended moves to this place, counted from the head of its run.
        self.moved = np.empty(len(self.heads), np.int64)
        self.moved[by_letter] = np.cumsum(sizes) - sizes
        self.runs_by_letter = self.letters[by_letter] * len(self.heads) + by_letter

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes the texts at ``a`` and at ``b`` share, up to ``most``."""
        shared = np.zeros(len(a), np.int64)
        open_ = np.flatnonzero(most > 0)
        while len(open_):
            differing = self.eight[a[open_] + shared[open_]] ^ self.eight[b[open_] + shared[open_]]
            lowest = differing & (~differing + np.uint64(1))
            equal = np.where(differing == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64) // 8)
            shared[open_] += equal
            open_ = open_[(equal == 8) & (shared[open_] < most[open_])]
        return np.minimum(shared, most)

    def matches(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Matching statistics of the texts, from their last bytes to their first.

        Yields which texts, the place reached in each, the length of the longest match that starts there, and its row in the index.
        """
        sizes = np.array([len(text) for text in texts])
        which = np.argsort(-sizes, kind="stable")
        data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes)[which]
        sizes = sizes[which]
        row, length = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        at = np.full(len(texts), self.at_head[0])
        for step in range(1, int(sizes.max(initial=0)) + 1):
            n = int(np.searchsorted(-sizes, -step, side="right"))
            letter = data[ends[:n] - step].astype(np.int64)
            run = np.searchsorted(self.heads, row[:n], side="right") - 1
            lost = np.flatnonzero(self.letters[run] != letter)
            if len(lost):
                # Go on from the nearest run of the letter, above or below, that shares more text.
                wanted = letter[lost]
                below = np.searchsorted(self.runs_by_letter, wanted * len(self.heads) + run[lost])
                near = np.stack([np.maximum(below - 1, 0), np.minimum(below, len(self.heads) - 1)])
                fits = self.runs_by_letter[near] // len(self.heads) == wanted
                near = self.runs_by_letter[near] % len(self.heads)
                places = np.stack([self.at_tail[near[0]], self.at_head[near[1]]])
                shared = np.stack([self.common(at[lost], place, length[lost]) for place in places])
                shared[~fits] = -1
                best, each = shared.argmax(axis=0), np.arange(len(lost))
                run[lost] = near[best, each]
                row[lost] = np.where(best == 0, self.tails[run[lost]], self.heads[run[lost]])
                at[lost], length[lost] = places[best, each], shared[best, each]
            row[:n] = self.moved[run] + row[:n] - self.heads[run]
            at[:n] -= 1
            length[:n] += 1
            yield which[:n], sizes[:n] - step, length[:n], row[:n]


def marks(stretches: pd.DataFrame, length: int = LENGTH) -> pd.Series:
    """For each stretch, the parts [from, to, from, to, ...] that documents before its own hold too.

    Rows are key, part (the text) and first_doc.  Only stretches of one key can hold equal strings.
    """
    found = [np.zeros(0, np.int32)] * len(stretches)
    varied = np.flatnonzero(stretches["key"].duplicated(keep=False))
    if len(varied):
        texts, docs = [bytes(text) for text in stretches["part"].iloc[varied]], stretches["first_doc"].to_numpy()[varied]
        index = RunIndex(texts, docs, length)
        later = np.flatnonzero(docs > stretches.iloc[varied].groupby("key")["first_doc"].transform("min").to_numpy())
        earlier = np.zeros((len(later), length + MOST_STRINGS), dtype=bool)
        for which, at, matched, row in index.matches([texts[i] for i in later]):
            long = np.flatnonzero(matched >= length)
            string = np.searchsorted(index.strings, row[long], side="right") - 1
            earlier[which[long], at[long]] = index.earliest[string] < docs[later[which[long]]]
        edges = np.diff(np.pad(earlier, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        for i in np.flatnonzero(earlier.any(axis=1)):
            ends = np.flatnonzero(edges[i]).reshape(-1, 2) + [0, length - 1]
            found[varied[later[i]]] = ends.ravel().astype(np.int32)
    return pd.Series(found, dtype=object)


def cut(data: bytes, spans: np.ndarray) -> tuple[int, int, bytes]:
    """Number of bytes and of parts removed, and the rest, once the parts in ``spans`` (from, to), sorted by from, are taken out."""
    begins, ends = spans[:, 0], np.maximum.accumulate(spans[:, 1])
    opens = np.append(True, begins[1:] > ends[:-1])
    begins, ends = begins[opens], ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)]
    kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)], strict=True))
    return int((ends - begins).sum()), len(begins), kept


def _stretches(docs: DataFrame, keys: np.ndarray, length: int, with_text: bool) -> DataFrame:
    """The stretches of ``docs`` whose anchors pass the sieve ``keys``: where they are, a hash of each, and its text if asked for."""

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True):
                data = text.encode()
                found, starts, strings = anchors(data, length)
                at = np.flatnonzero(passes(keys, found))
                ends = (starts + strings + length - 1)[at].tolist()
                for key, start, end in zip(found[at].view(np.int64).tolist(), starts[at].tolist(), ends, strict=True):
                    part = data[start:end]
                    stretch = xxhash.xxh3_64_intdigest(part) - (1 << 63)
                    rows.append((doc_id, text_key, start, end, key, stretch, *([part] if with_text else [])))
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, text_key int, start int, end int, key long, stretch long" + (", part binary" if with_text else "")
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.mapInPandas(around, schema)


def _shared_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """A sieve of the anchors that several documents hold."""

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [np.unique(anchors(text.encode(), length)[0]) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(each) for each in keys])
            # Five bytes tell anchors apart well enough here, and make fewer bytes to shuffle.
            yield pd.DataFrame({"key": (np.concatenate(keys) & np.uint64((1 << 40) - 1)).view(np.int64), "doc_id": ids})

    held = docs.select("doc_id", "text").mapInPandas(holders, "key long, doc_id long")
    return sieve(held.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept for every row of ``docs`` (doc_id long, text).

    A byte of the text, as UTF-8, is removed when a string of ``length`` bytes (at least 24) around it also stands in a document with a smaller
    doc_id.  All is judged on the texts as they are, so an earlier copy counts even if it is removed itself.  n_spans counts the
    unbroken parts removed, and ``kept`` holds the remaining bytes, in which a letter can be cut.  A null text counts as empty.  Rows that repeat a
    doc_id never lose text to each other, and rows without one neither lose text nor cause others to.  Other columns are not looked at.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.hash("text").alias("text_key"), F.octet_length("text").cast("long").alias("n_bytes"))
    long = (F.col("n_bytes") >= length) & F.col("doc_id").isNotNull()

    # Whole copies of an earlier document lose everything, and have no string that the first one lacks.
    digest = F.sha2("text", 256).alias("digest")
    copied = rows.where(long).select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    copied = stored(copied.where("first_doc < last_doc").select("digest", "first_doc"), "copied-texts")
    rows = rows.withColumn("digest", digest).join(broadcast_if_small(copied, MAX_BROADCAST_TEXTS), "digest", "left").drop("digest")
    is_copy = F.coalesce(F.col("doc_id") > F.col("first_doc"), F.lit(False))
    compared = rows.where(long & ~is_copy).select("doc_id", "text_key", "text")

    places = _stretches(compared, _shared_anchors(compared, length), length, with_text=False)
    firsts = stored(places.groupBy("key", "stretch").agg(F.min("doc_id").alias("first_doc")), "stretches")
    varied = sieve(firsts.groupBy("key").agg(F.count("*").alias("stretches")).where("stretches > 1"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in gathered(batches, STRETCHES_AT_ONCE, "key"):
            found = batch[["key", "stretch"]].assign(marks=marks(batch, length))
            yield found[found["marks"].str.len() > 0]

    texts = _stretches(compared, varied, length, with_text=True).groupBy("key", "stretch", "part").agg(F.min("doc_id").alias("first_doc"))
    marked = texts.repartition("key").sortWithinPartitions("key").mapInPandas(mark, "key long, stretch long, marks array<int>")
    firsts = stored(firsts.join(marked, ["key", "stretch"], "left"), "marked-stretches")

    ends = F.when(F.col("doc_id") > F.col("first_doc"), F.array("start", "end")).otherwise(F.transform("marks", lambda end: end + F.col("start")))
    removed = places.join(firsts, ["key", "stretch"]).select("doc_id", "text_key", ends.alias("ends")).where(F.size("ends") > 0)
    spans = removed.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("ends")).alias("spans"))

    def taken(texts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        results = []
        for text, flat in zip(texts, ends, strict=True):
            parts = np.asarray(flat).reshape(-1, 2)
            results.append(cut(text.encode(), parts[np.argsort(parts[:, 0], kind="stable")]))
        return pd.DataFrame(results, columns=["n_removed", "n_spans", "kept"])

    rest = F.pandas_udf(taken, "n_removed long, n_spans long, kept binary")
    joined = rows.where(~is_copy).join(spans, ["doc_id", "text_key"], "left")
    nothing = F.lit(0).cast("long")
    whole = joined.where("spans is null").select("doc_id", "n_bytes", nothing.alias("n_removed"), nothing.alias("n_spans"), F.encode("text", "UTF-8").alias("kept"))
    shortened = joined.where("spans is not null").select("doc_id", "n_bytes", rest("text", "spans").alias("rest")).select("doc_id", "n_bytes", "rest.*")
    copies = rows.where(is_copy).select(
        "doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.encode(F.lit(""), "UTF-8").alias("kept")
    )
    return whole.unionByName(shortened).unionByName(copies)
