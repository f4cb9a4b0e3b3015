"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters
becomes one vector by binding: its letters' vectors, each rotated by its place in
the run, are multiplied.  A text is the bundle (sum) of its runs' vectors, a
language the bundle of its texts, and a text is in the language whose bundle
points most nearly the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import use_small_batches

DIMENSIONS = 512
SYMBOLS = 4096
RUN = 3


def letter_vectors(seed: int = 7) -> np.ndarray:
    """(place in the run, symbol, dimension): one random vector per symbol, rotated by one step for each place.

    A letter's symbol is its code point modulo 4096; symbol 0 stands for the gap between words.
    """
    base = np.random.default_rng(seed).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, place, axis=1) for place in range(RUN)])


LETTER = np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), dtype=bool)


def text_vector(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """Bundle of all letter runs of a text, gaps between words counting as one letter; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = LETTER[codes]
    if not is_letter.any():
        return None
    symbols = np.where(is_letter, codes % (SYMBOLS - 1) + 1, 0).astype(np.int64)
    symbols = np.concatenate([[0], symbols[is_letter | np.concatenate([[False], is_letter[:-1]])], [0]])
    keys, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(keys), 4096):
        part = keys[at : at + 4096]
        bound = letters[0, part // SYMBOLS**2] * letters[1, part // SYMBOLS % SYMBOLS] * letters[2, part % SYMBOLS]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn_profiles(labelled: DataFrame, max_rows_per_language: int = 20_000) -> dict[str, np.ndarray]:
    """Unit vector of each language, from the ``text`` and ``lang`` of labelled rows.

    At most about ``max_rows_per_language`` texts of a language are read, chosen by a
    hash of the text.  Each text counts with length one, whatever its size.  Only
    one summed vector per language and task leaves the workers.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(float(max_rows_per_language)) / F.count("*")).alias("share"))
    drawn = labelled.join(share, "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    )

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, sums = letter_vectors(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                vector = text_vector(text, letters)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector / max(np.linalg.norm(vector), 1e-9)
        yield pd.DataFrame(
            [(lang, at, float(v)) for lang, vector in sums.items() for at, v in enumerate(vector)],
            columns=["lang", "at", "v"],
        )

    sums = drawn.select("lang", "text").mapInPandas(bundle, "lang string, at int, v double")
    summed = sums.groupBy("lang", "at").agg(F.sum("v").alias("v"))
    profiles: dict[str, np.ndarray] = {}
    for row in summed.collect():
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS, dtype=np.float32))[row["at"]] = row["v"]
    profiles = {lang: vector / max(np.linalg.norm(vector), 1e-9) for lang, vector in profiles.items()}
    return dict(sorted(profiles.items()))


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs``, from the whole ``text`` alone.

    ``score`` is the cosine with the best language's profile, 0 at least.  Texts
    that are null or have no letter, and all texts when nothing was learned, get
    ``und`` and 0.  Equal cosines go to the language first in order.
    """
    use_small_batches(docs.sparkSession)
    names = list(profiles)
    matrix = np.array([profiles[name] for name in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_vectors()
        for texts in batches:
            rows = []
            for text in texts:
                vector = text_vector(text, letters) if names else None
                if vector is None:
                    rows.append(("und", 0.0))
                    continue
                cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
                best = int(np.argmax(cosines))
                rows.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select("doc_id", guess("text").alias("guess")).select("doc_id", "guess.lang_pred", "guess.score")
