"""Judge texts by a linear model that is trained on the pooled votes of simple rules.

Each rule looks at one trait of a text and votes for or against a fault, or
abstains.  Expectation-maximisation estimates how often each rule is right, from
how the rules agree, and with that how likely each text has the fault.  These
probabilities train a sparse linear model over hashed words, word beginnings and
traits, which then scores every text.  There are two faults: junk and toxic language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import use_small_batches

#: Trait, and where a vote for junk begins and a vote against it ends.  Below 0 means that small values are junk.
JUNK_RULES = (("symbols", 0.06, 0.045), ("capitals", 0.2, 0.1), ("short", -0.1, -0.15), ("distinct", -0.3, -0.45), ("repeated", 0.06, 0.03))
BINS = 40
LEAST_TOXIC_TEXTS = 4
LETTERS = re.compile(r"[^\W\d_]+")
#: Letters in a beginning, and the share of a text's words that must have it to count.
BEGINNINGS = (3, 4, 5, 6)
LEAST_SHARE = 0.01


def traits(text: Column) -> Column:
    """Shares of symbols and capitals among characters, and of short, distinct and repeated words among words.

    Every text is measured as if a few ordinary words were added, so that a short one needs more to stand out.
    """
    length, words = F.length(text) + 100, F.regexp_count(text, F.lit(r"\S+")) + 15
    return F.struct(
        ((F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")) + 2) / length).alias("symbols"),
        ((F.regexp_count(text, F.lit(r"\p{Lu}")) + 2) / length).alias("capitals"),
        ((F.regexp_count(text, F.lit(r"(?<!\S)\p{L}{1,3}(?!\S)")) + 4) / words).alias("short"),
        ((F.size(F.array_distinct(F.split(text, r"\s+"))) + 12) / words).alias("distinct"),
        (F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s\1(?!\S)")) / words).alias("repeated"),
    )


def described(docs: DataFrame) -> DataFrame:
    """doc_id, text, traits, has_words, and bins: hashes of the binned traits."""
    known = docs.select("doc_id", "text", traits(F.col("text")).alias("traits"))
    bins = [F.xxhash64(F.lit(name), F.floor(F.col("traits")[name] * BINS)) for name, _, _ in JUNK_RULES]
    has_words = F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False))
    return known.select("doc_id", "text", "traits", has_words.alias("has_words"), F.array(*bins).alias("bins"))


def features(text: str | None, bins: np.ndarray) -> np.ndarray:
    """``bins``, and hashes of the text's distinct words (runs of letters) and of the beginnings that many of its words share.

    Beginnings find an insult in all its forms, also those that no labelled text has.
    """
    words = LETTERS.findall((text or "").lower())
    found, least = set(words), max(2, math.ceil(LEAST_SHARE * len(words)))
    for length in BEGINNINGS:
        begun = Counter([word[:length] for word in words if len(word) > length])
        found.update(f"{start}-" for start, n in begun.items() if n >= least)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return np.concatenate([np.asarray(bins, dtype=np.int64), hashes.view(np.int64)])


def pool_votes(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of the fault for each row of ``votes`` (1 for it, 0 against it, -1 abstains), by expectation-maximisation.

    Each rule has its own rate of hits among faulty and among sound rows.  It starts as one that seldom cries wolf.
    """
    if not votes.size:
        return np.zeros(len(votes))
    hit, false_alarm, prior = np.full(votes.shape[1], 0.3), np.full(votes.shape[1], 0.005), 0.1
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + np.where(
            votes == 1, np.log(hit / false_alarm), np.where(votes == 0, np.log((1 - hit) / (1 - false_alarm)), 0)
        ).sum(axis=1)
        faulty = 1 / (1 + np.exp(-odds))
        cast = votes >= 0
        for rate, weight in ((hit, faulty), (false_alarm, 1 - faulty)):
            total = (cast * weight[:, None]).sum(axis=0)
            rate[:] = np.clip(((votes == 1) * weight[:, None]).sum(axis=0) / np.maximum(total, 1e-9), 0.001, 0.999)
        prior = float(np.clip(faulty.mean(), 0.001, 0.999))
    return faulty


@dataclass
class LinearModel:
    """Weights of hashed features in the order of their hashes, and a constant."""

    keys: np.ndarray
    weights: np.ndarray
    constant: float

    def odds(self, features: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Log-odds of ``rows`` texts whose features lie one after the other, ``row`` naming the text of each."""
        total = np.full(rows, self.constant)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, features), len(self.keys) - 1)
            total += np.bincount(row, np.where(self.keys[at] == features, self.weights[at], 0), rows)
        return total


def train(rows: list[np.ndarray], target: np.ndarray, passes: int = 8, sparsity: float = 2.5, rate: float = 0.6) -> LinearModel:
    """Logistic regression on probabilities, one text at a time, with weights held at 0 until the evidence outweighs ``sparsity``.

    The model is the mean over the later half of the passes, so that the texts seen last don't count for more than others.
    """
    if not rows:
        return LinearModel(np.zeros(0, dtype=np.int64), np.zeros(0), 0.0)
    keys, index = np.unique(np.concatenate(rows), return_inverse=True)
    parts = np.split(index, np.cumsum([len(row) for row in rows])[:-1])
    pull, squares, weights = np.zeros(len(keys)), np.zeros(len(keys)), np.zeros(len(keys))
    constant = float(np.log(np.clip(target.mean(), 0.001, 0.999) / (1 - np.clip(target.mean(), 0.001, 0.999))))
    order = np.random.default_rng(3)
    mean, mean_constant, averaged = np.zeros(len(keys)), 0.0, passes - passes // 2
    for turn in range(passes):
        for i in order.permutation(len(parts)):
            at = parts[i]
            error = 1 / (1 + np.exp(-np.clip(constant + weights[at].sum(), -30, 30))) - target[i]
            grown = squares[at] + error * error
            pull[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights[at]
            squares[at] = grown
            weights[at] = np.where(
                np.abs(pull[at]) <= sparsity,
                0,
                -(pull[at] - np.sign(pull[at]) * sparsity) / ((0.1 + np.sqrt(grown)) / rate),
            )
            constant -= 0.01 * error
        if turn >= passes - averaged:
            mean += weights / averaged
            mean_constant += constant / averaged
    used = mean != 0
    return LinearModel(keys[used], mean[used], mean_constant)


def _lexicon(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Hashes that occur in several toxic texts and in hardly any other."""
    if not toxic.any():
        return np.zeros(0, dtype=np.int64)
    keys, n_toxic = np.unique(np.concatenate([row for row, bad in zip(rows, toxic, strict=True) if bad]), return_counts=True)
    others = [row for row, bad in zip(rows, toxic, strict=True) if not bad]
    clean, n_clean = np.unique(np.concatenate(others), return_counts=True) if others else (keys[:0], n_toxic[:0])
    in_clean = np.zeros(len(keys), dtype=np.int64)
    _, a, b = np.intersect1d(keys, clean, return_indices=True)
    in_clean[a] = n_clean[b]
    return keys[(n_toxic >= LEAST_TOXIC_TEXTS) & (n_toxic > 20 * in_clean)]


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> tuple[LinearModel, LinearModel]:
    """Models of junk and of toxic language, from at most about ``max_rows`` labelled texts.

    ``labels`` (doc_id, toxic) supplies examples of toxic language.  Words typical of it are learned on two halves of the
    sample; each list is a rule, and the label itself is a third.  Junk needs no label.
    """
    use_small_batches(docs.sparkSession)

    def listed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, bins in batches:
            yield pd.Series([np.sort(features(*row)) for row in zip(texts, bins, strict=True)])

    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(marked.count(), 1)
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = described(docs.join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi")).where("has_words")
    sample = sample.select("doc_id", "traits", F.pandas_udf(listed, "array<long>")("text", "bins").alias("features"))
    sample = sample.join(drawn, "doc_id").select("doc_id", "toxic", "traits.*", "features").toArrow().to_pandas()
    # Training goes text by text, so their order must not depend on how the rows were dealt to tasks.
    sample["key"] = [xxhash.xxh3_64_intdigest(row.tobytes()) for row in sample["features"]]
    sample = sample.sort_values(["key", "doc_id"], ignore_index=True).drop_duplicates("key", ignore_index=True)
    rows = [np.asarray(row, dtype=np.int64) for row in sample["features"]]
    votes = []
    for name, fault, sound in JUNK_RULES:
        value = np.sign(fault) * sample[name].to_numpy(dtype=float)
        votes.append(np.where(value > fault, 1, np.where(value < sound, 0, -1)))
    junk = pool_votes(np.stack(votes, axis=1))
    label = sample["toxic"].fillna(-1).to_numpy(dtype=np.int64)
    half = np.arange(len(rows)) % 2 == 0
    votes = [label]
    for side in (half, ~half):
        words = _lexicon([row for row, taken in zip(rows, side, strict=True) if taken], label[side] == 1)
        votes.append(np.array([int(np.isin(row, words).any()) for row in rows], dtype=np.int64))
    toxic = pool_votes(np.stack(votes, axis=1))
    return train(rows, junk), train(rows, toxic)


def judge(docs: DataFrame, models: tuple[LinearModel, LinearModel], max_toxicity: float = 0.2) -> DataFrame:
    """doc_id, quality, toxicity and kept for every row of ``docs``.

    ``quality`` is the probability that the whole text is not junk.  A text without a letter or digit, and a null one, has
    quality 0.  Repeated rows are each returned, with equal scores.  ``kept`` asks for a quality of at least 0.5 and a
    toxicity below ``max_toxicity``.
    """
    use_small_batches(docs.sparkSession)

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, bins in batches:
            rows = [features(*row) for row in zip(texts, bins, strict=True)]
            flat = np.concatenate([*rows, np.zeros(0, dtype=np.int64)])
            row = np.repeat(np.arange(len(rows)), [len(found) for found in rows])
            junk, toxic = (1 / (1 + np.exp(-np.clip(m.odds(flat, row, len(rows)), -30, 30))) for m in models)
            yield pd.DataFrame({"quality": 1 - junk, "toxicity": toxic})

    scores = F.pandas_udf(score, "quality double, toxicity double")
    scored = described(docs).select("doc_id", "has_words", scores("text", "bins").alias("scores"))
    quality = F.when(F.col("has_words"), F.col("scores.quality")).otherwise(0.0)
    return scored.select("doc_id", quality.alias("quality"), "scores.toxicity").withColumn(
        "kept", (F.col("quality") >= 0.5) & (F.col("toxicity") < max_toxicity)
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that ``judge`` keeps.  Repeated rows are kept or dropped together."""
    row = docs.select(F.struct(*docs.columns).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("key")).alias("doc_id"), "text")
    bad = judge(row, learn(docs, labels)).where(~F.col("kept")).select(F.col("doc_id").alias("bad")).distinct()
    same = row["doc_id"]["doc_id"].eqNullSafe(F.col("bad.doc_id")) & (row["doc_id"]["key"] == F.col("bad.key"))
    return row.join(bad, same, "left_anti").select("row.*")
