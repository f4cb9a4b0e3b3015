"""Find phrases whose words occur together far more often than apart.

Texts are first parsed into overlapping chunks: a chunk runs from one trigger word
to the next, and on for as many words as a phrase can reach beyond it.  Which words are triggers
depends on nothing but their letters, so repeated passages give equal chunks wherever they stand, and a dictionary of distinct
chunks with their frequencies stands for all texts.  A phrase belongs to the chunk in which it starts before the next trigger,
so words that two chunks share are counted once.

Only phrases whose parts are all frequent can be frequent themselves.  So hashes of
short phrases are counted first, and longer ones are only looked at where the shorter ones in them passed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.llm.shared import gathered, passes, sieve, stored, use_small_batches

LONGEST = 4
#: One word in so many, by its hash, begins a new chunk.
TRIGGER = 16
#: Stands between the pieces of a text; no word contains it.
BREAK = "."
PARSED = bytes.maketrans(b",;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"........." + b" abcdefghijklmnopqrstuvwxyz")
CHUNKS_AT_ONCE = 50_000
SALTS = 64


def chunks_of(text: str | None) -> list[tuple[str, int]]:
    """The chunks of a text, each with the number of its words and breaks before the next chunk starts."""
    words = (text or "").encode().translate(PARSED).replace(b".", b" . ").split()
    starts = [at for at, word in enumerate(words) if at and zlib.crc32(word) % TRIGGER == 0 and word != b"."]
    ends = [*starts, len(words)]
    return [
        (b" ".join(words[start : end + LONGEST - 1]).decode(), end - start)
        for start, end in zip([0, *starts], ends, strict=True)
        if end > start
    ]


def dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, copies): the distinct chunks of the texts of each language, and how often each occurs."""
    use_small_batches(docs.sparkSession)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(lang, *chunk) for lang, text in zip(batch["lang"], batch["text"], strict=True) for chunk in chunks_of(text)]
            yield pd.DataFrame(rows, columns=["lang", "chunk", "own"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parsed = texts.mapInPandas(parse, "lang string, chunk string, own long")
    return stored(parsed.groupBy("lang", "chunk", "own").agg(F.count("*").alias("copies")), "phrase-chunks", "zstd")


class Words:
    """The words of many chunks in a row, with a break after each chunk.

    ``codes`` number the distinct words (``known``).  For each size, ``hashes`` (up to ``hashed`` words) tells what phrase starts at a
    word, and ``whole`` (one word more) whether no break is in it.
    """

    def __init__(self, chunks: pd.DataFrame, hashed: int):
        text = pa.large_string()
        ended = pc.binary_join_element_wise(pa.array(chunks["chunk"], text), pa.scalar(BREAK, text), pa.scalar(" ", text))
        split = pc.split_pattern(ended, " ")
        encoded = split.flatten().dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.known = np.array(encoded.dictionary.to_pylist(), dtype=object)
        n, sizes = len(self.codes), pc.list_value_length(split).to_numpy()
        self.chunk = np.repeat(np.arange(len(chunks)), sizes)
        self.copies = chunks["copies"].to_numpy()[self.chunk]
        self.own = np.arange(n) - (np.cumsum(sizes) - sizes)[self.chunk] < chunks["own"].to_numpy()[self.chunk]
        is_word = (self.known != BREAK)[self.codes]
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, self.known), np.uint64, len(self.known))[self.codes]
        self.lang, self.langs = pd.factorize(chunks["lang"].to_numpy())
        seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, self.langs), np.uint64, len(self.langs))
        self.hashes, self.whole = [words ^ seeds[self.lang][self.chunk]], [is_word]
        for more in range(1, hashed + 1):
            self.whole.append(self.whole[-1][:-1] & is_word[more:])
            if more == hashed:
                break
            mixed = (self.hashes[-1][:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[more:]
            self.hashes.append((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F))

    def counted(self, at: np.ndarray, size: int) -> pd.DataFrame:
        """lang, phrase and n of the distinct phrases of ``size`` words that start at ``at``."""
        phrase = self.lang[self.chunk[at]]
        for more in range(size):
            phrase, _ = pd.factorize(phrase * len(self.known) + self.codes[at + more])
        n = np.bincount(phrase, self.copies[at]).astype(np.int64)
        first = np.empty(len(n), np.int64)
        first[phrase[::-1]] = at[::-1]
        text = self.known[self.codes[first]]
        for more in range(1, size):
            text = text + " " + self.known[self.codes[first + more]]
        return pd.DataFrame({"lang": self.langs[self.lang[self.chunk[first]]], "phrase": text, "size": size, "n": n})

    def parts_pass(self, size: int, places: np.ndarray) -> np.ndarray:
        """Where phrases of ``size`` words start whose first and last ``size - 1`` words both pass the sieve."""
        part = passes(places, self.hashes[size - 2]) & self.whole[size - 2]
        return part[:-1] & part[1:] & self.whole[size - 1]


def _frequent_hashes(chunks: DataFrame, sizes: tuple[int, ...], least: int, below: np.ndarray | None) -> np.ndarray:
    """A sieve of all phrases of the given sizes that occur ``least`` times; where ``below`` is given, their parts must pass it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in gathered(batches, CHUNKS_AT_ONCE):
            words = Words(batch, sizes[-1])
            for size in sizes:
                found = words.whole[size - 1] if below is None else words.parts_pass(size, below)
                at = np.flatnonzero(found & words.own[: len(found)])
                places, keys = pd.factorize(words.hashes[size - 1][at])
                yield pd.DataFrame({"key": keys.view(np.int64), "n": np.bincount(places, words.copies[at], len(keys)).astype(np.int64)})

    counts = chunks.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return sieve(counts.where(F.col("n") >= least))


def frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of up to ``LONGEST`` words that occur at least ``least`` times, counted exactly."""
    short = _frequent_hashes(chunks, (1, 2), least, None)
    three = _frequent_hashes(chunks, (3,), least, short)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in gathered(batches, CHUNKS_AT_ONCE):
            words = Words(batch, LONGEST - 1)
            for size in range(1, LONGEST + 1):
                if size < LONGEST:
                    hashes = words.hashes[size - 1]
                    found = words.whole[size - 1] & passes(short if size < 3 else three, hashes)
                else:
                    found = words.parts_pass(size, three)
                at = np.flatnonzero(found & words.own[: len(found)])
                yield words.counted(at, size)

    counted = chunks.mapInPandas(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scored(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of each candidate, cut where it scores lowest."""
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), words.alias("words"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    firsts = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    parted = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    return parted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def _covered(candidates: DataFrame, percent: int) -> DataFrame:
    """(lang, phrase) of candidates that mostly occur inside one longer candidate."""
    longer = candidates.where("size > 2").select("lang", "a", "size", F.split("phrase", " ").alias("words"))
    sizes = longer.select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
    parts = sizes.select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("at"))
    inside = parts.select("lang", F.array_join(F.slice("words", F.col("at"), F.col("part")), " ").alias("phrase"), "a")
    most = inside.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    return candidates.join(most, ["lang", "phrase"]).where(100 * F.col("around") >= percent * F.col("a")).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts end at ``. , ; : ! ?`` and line ends into pieces, and those at spaces and tabs into words, with A-Z lower-cased.  A
    phrase has two to four words of one piece and occurs ``a`` times, at least ``least``.  It is cut in two where the
    score is lowest: 2,000,000 * a / (l + r), rounded down, l and r being how often its two parts occur, and n all words of
    the language.  Phrases that occur inside one longer phrase ``covered`` percent of the time are left out.  Ties go to
    the more frequent phrase, then to the first in code-point order.  A null lang is ``und``; null texts have no words, repeated rows count each
    time, and other columns are not looked at.
    """
    chunks = dictionary(docs)
    phrases = stored(frequent_phrases(chunks, least), "phrases")
    breaks = F.size(F.filter(F.slice(F.split("chunk", " "), F.lit(1), F.col("own").cast("int")), lambda word: word == BREAK))
    totals = chunks.groupBy("lang").agg(F.sum((F.col("own") - breaks) * F.col("copies")).cast("long").alias("n"))
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")
    scored = _scored(phrases, candidates).join(_covered(candidates, covered), ["lang", "phrase"], "left_anti")
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each share of a language first, so that no task sorts all of its phrases.
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
