"""Exact subword token counts, with a shortcut for words that are one token.

A SentencePiece BPE vocabulary that never continues after a space cuts every
text at its spaces: no merge can cross them.  So a text's token count is the sum
over its space-led pieces ("pre-tokens").  Most pre-tokens are vocabulary
strings that encode alone as a single token; those are found once, before the
job starts, and only counted.  The others are merged by the tokenizer, each
distinct one once per task while the memory for them lasts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import use_small_batches

SPACE = "▁"
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


def one_token_words(model: bytes) -> frozenset[str]:
    """Words that, after a space, encode as exactly one token; the empty word stands for a single space at the end.

    Raises ValueError when the vocabulary has a piece with a space after another
    character, or the model rewrites its input, since pieces would then depend
    on their neighbours.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        raise ValueError("the vocabulary joins words across spaces")
    probe = "A  ﬁ Å\tb "
    if tokenizer.decode(tokenizer.encode(probe)) != probe:
        raise ValueError("the model normalises its input")
    words = [piece[1:] for piece in pieces if piece.startswith(SPACE) and piece.strip(SPACE)]
    found = {word for word, ids in zip(words, tokenizer.encode(words), strict=True) if len(ids) == 1}
    return frozenset(found | {""})


def pre_tokens(text: str) -> list[str]:
    """Cut ``text`` before each run of spaces, leaving out the one space that the tokenizer adds itself."""
    if SPACE in text:
        text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [piece[1:] for piece in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def count_texts(texts: Iterable[str | None], tokenizer, known: dict[str, int], single: frozenset[str]) -> list[int]:
    """Token count of each text; ``known`` is a memory of earlier pre-tokens that this function fills and empties."""
    counts = []
    for text in texts:
        if not text:
            counts.append(0)
            continue
        words = pre_tokens(text)
        new = [word for word in set(words) if word not in known]
        lengths = dict(zip(new, map(len, tokenizer.encode(new, num_threads=1)), strict=True)) if new else {}
        long = {word: n for word, n in lengths.items() if len(word) > LONGEST_REMEMBERED}
        known.update(lengths)
        counts.append(sum(map(known.__getitem__, words)))
        for word in long:
            del known[word]
        if len(known) > REMEMBERED:
            known.clear()
            known.update(dict.fromkeys(single, 1))
    return counts


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs``.

    Reads ``doc_id`` and ``text`` and counts whole texts, as the SentencePiece
    model at ``model_path`` encodes them without begin and end tokens.  A null
    text counts as empty, with 0 bytes and 0 tokens; repeated rows each get
    their row; an empty table gives an empty result.
    """
    use_small_batches(docs.sparkSession)
    model = Path(model_path).read_bytes()
    single = one_token_words(model)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        known = dict.fromkeys(single, 1)
        for texts in batches:
            yield pd.Series(count_texts(texts, tokenizer, known, single), dtype="int64")

    n_tokens = F.pandas_udf(count, "long")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
