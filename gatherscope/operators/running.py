"""Running totals within a key that stay balanced when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task, so a group
holding a tenth of all events would be sorted by a single task.  Here keys
larger than ``chunk_rows`` are cut into sub-ranges of their whole order, so
that rows tied on its first column are split too.  Each (key, sub-range) is a window partition of bounded size; the
totals of a key's earlier sub-ranges are then added as a carry.

The sub-range of a row is a pure function of its values and of split points
chosen once from a sample (as Spark's range partitioner does), so every branch
of the plan that recomputes it agrees.  Only hot keys and their split points
reach the driver: at most ``rows / chunk_rows`` keys and a fixed number of
sampled values per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows one task sorts for a single key before the key is split.
DEFAULT_CHUNK_ROWS = 2_000_000
# Sampled values per chunk used to place split points.
SAMPLES_PER_CHUNK = 40


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def _partitioned(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window


def _null_first_sort_key(values):
    return [(v is not None, v) for v in values]


def _keys_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def _split_table(df: DataFrame, keys: list[str], order: list[str], chunk_rows: int, seed: int) -> DataFrame | None:
    """(keys..., _splits) for keys holding more than ``chunk_rows`` rows, or None when no key does."""
    spark = df.sparkSession
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > chunk_rows)
    hot = counts.collect()
    if not hot:
        return None
    chunks = {tuple(r[k] for k in keys): math.ceil(r["_n"] / chunk_rows) for r in hot}
    fraction = min(1.0, SAMPLES_PER_CHUNK * sum(chunks.values()) / sum(r["_n"] for r in hot))

    sampled = df.select(*keys, F.struct(*order).alias("_at"))
    at_type = sampled.schema["_at"].dataType
    if keys:
        hot_keys = spark.createDataFrame([r[:len(keys)] for r in hot], df.select(*keys).schema)
        renamed = hot_keys.select(*[F.col(k).alias(f"_h_{k}") for k in keys])
        sampled = sampled.join(F.broadcast(renamed), _keys_match(sampled, renamed, keys, "_h_"), "left_semi")
    values: dict[tuple, list] = {}
    for r in sampled.sample(fraction=fraction, seed=seed).collect():
        values.setdefault(tuple(r[k] for k in keys), []).append(tuple(r["_at"]))

    rows = []
    for key, n_chunks in chunks.items():
        ordered = sorted(values.get(key, []), key=_null_first_sort_key)
        splits = list({ordered[(i * len(ordered)) // n_chunks] for i in range(1, n_chunks)} if ordered else ())
        rows.append((*key, splits))
    schema = T.StructType(
        [df.schema[k] for k in keys] + [T.StructField("_splits", T.ArrayType(at_type, containsNull=False))]
    )
    return spark.createDataFrame(rows, schema)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: dict[str, str | Column],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    seed: int = 17,
) -> DataFrame:
    """Add one column per entry of ``weights``: its sum over rows of the same key up to and including this row.

    ``order`` names columns sorted ascending with NULLs first; it should be a
    total order within a key for the result to be deterministic (append unique
    tie-breakers).  NULL keys form one key, as in a window.  All sums share one
    sort and one split of hot keys.
    """
    keys = list(keys)
    order = list(order)
    outs = list(weights)
    tmp = {out: f"_w{i}" for i, out in enumerate(outs)}
    weighted = df.select(
        "*", *[(F.col(w) if isinstance(w, str) else w).cast("long").alias(tmp[out]) for out, w in weights.items()]
    )

    splits = _split_table(weighted, keys, order, chunk_rows, seed)
    if splits is None:
        window = _partitioned(keys).orderBy(*[_asc(o) for o in order])
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return weighted.select(*df.columns, *[F.sum(tmp[out]).over(frame).alias(out) for out in outs])

    renamed = splits.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_splits")
    if keys:
        located = weighted.join(F.broadcast(renamed), _keys_match(weighted, renamed, keys, "_s_"), "left")
    else:
        located = weighted.crossJoin(F.broadcast(renamed))
    sub = F.coalesce(F.array_size(F.filter(F.col("_splits"), lambda s: s <= F.struct(*order))), F.lit(0))
    chunked = located.select(
        *df.columns, *tmp.values(), sub.alias("_sub"), F.col("_splits").isNotNull().alias("_hot")
    )

    local_window = (
        Window.partitionBy(*keys, "_sub")
        .orderBy(*[_asc(o) for o in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = chunked.select("*", *[F.sum(tmp[out]).over(local_window).alias(f"_l{tmp[out]}") for out in outs])

    totals = chunked.where(F.col("_hot")).groupBy(*keys, "_sub").agg(
        *[F.sum(tmp[out]).alias(f"_t{tmp[out]}") for out in outs]
    )
    earlier = _partitioned(keys).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.col("_sub").alias("_c_sub"),
        *[F.coalesce(F.sum(f"_t{tmp[out]}").over(earlier), F.lit(0)).alias(f"_c{tmp[out]}") for out in outs],
    )
    cond = local["_sub"] == carry["_c_sub"]
    if keys:
        cond = cond & _keys_match(local, carry, keys, "_c_")
    joined = local.join(F.broadcast(carry), cond, "left")
    return joined.select(
        *[local[c] for c in df.columns],
        *[(local[f"_l{tmp[out]}"] + F.coalesce(carry[f"_c{tmp[out]}"], F.lit(0))).alias(out) for out in outs],
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: str | Column,
    out_col: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    seed: int = 17,
) -> DataFrame:
    """Add ``out_col`` = sum of ``weight`` over rows of the same key up to and including this row."""
    return running_totals(df, keys, order, {out_col: weight}, chunk_rows, seed)


def row_number_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Position 1..n within the key by ``order`` (a skew-safe ``row_number``)."""
    return running_total(df, keys, order, F.lit(1), out_col, chunk_rows)
