"""Helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.sources.tables import broadcast_if_small as broadcast_if_small
from gatherscope.sources.tables import shuffles_freed
from gatherscope.sources.tables import stored as stored

BATCH_ROWS = 256
#: Bits of a sieve; at 8 MB it can go to every task, whatever it was made from.
SIEVE_BITS = 1 << 26


def use_small_batches(spark: SparkSession) -> None:
    """Hand long texts to Python in batches of a few hundred rows, so that a worker's memory stays bounded."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that the result does not depend on Unicode case rules."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@contextmanager
def one_row_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python one at a time, for jobs run inside the block whose rows are whole files."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def sieve(keys: DataFrame) -> np.ndarray:
    """A bit map of fixed size that holds the column ``key`` (long) of ``keys``.

    ``passes`` lets all of these keys through, and others by chance, the more the fuller the map is.
    """
    at = F.col("key").bitwiseAND(SIEVE_BITS - 1)
    bit = F.expr(f"shiftleft(1L, cast(key & {SIEVE_BITS - 1} & 63 as int))")
    with shuffles_freed(keys.sparkSession):
        filled = keys.groupBy(F.shiftright(at, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    places = np.zeros(SIEVE_BITS // 64, dtype=np.int64)
    places[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    return places.view(np.uint64)


def passes(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (uint64) may be among those that the sieve was made from."""
    at = keys & np.uint64(SIEVE_BITS - 1)
    return (places[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def gathered(batches: Iterator[pd.DataFrame], rows: int, key: str | None = None) -> Iterator[pd.DataFrame]:
    """The same rows in fewer batches of at least ``rows`` rows; with ``key``, rows that follow each other with an equal key stay together."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if held and sum(map(len, held)) >= rows:
            keys = batch[key].to_numpy() if key else None
            same = 0 if key is None else int(np.argmax(np.append(keys != held[-1][key].iloc[-1], True)))
            held.append(batch.iloc[:same])
            if same == len(batch):
                continue
            yield pd.concat(held, ignore_index=True)
            held, batch = [], batch.iloc[same:]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)
