"""Stable row numbers 1..N without a global sort.

A row's number is its position in the export: files in path order, rows in
file order.  Only a one-row-per-file table of row counts is aggregated and
prefix-summed; the data itself is never shuffled.  The same files always give
the same numbers, so every job reading them agrees on the numbering, and
identical rows keep separate numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are broadcast: one row per input file.  Above this many files the
# offsets join falls back to a shuffle join on the file path.
MAX_BROADCAST_FILES = 200_000


def number_rows_by_position(df: DataFrame, id_col: str) -> DataFrame:
    """Prepend ``id_col`` = 1..N by position in the underlying files.

    ``df`` must be a direct file scan (it needs the hidden ``_metadata`` column).
    """
    try:
        located = df.select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
            *df.columns,
        )
    except Exception as exc:  # AnalysisException when the input is not a file scan
        raise ValueError("number_rows_by_position needs a DataFrame read directly from files") from exc

    per_file = (
        df.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        .groupBy("_file")
        .agg((F.max("_row") + 1).alias("_rows"))
    )
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    if len(df.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    numbered = located.join(offsets, "_file")
    return numbered.select((F.col("_offset") + F.col("_row") + 1).alias(id_col), *df.columns)
