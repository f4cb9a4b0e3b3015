"""Split the raw tables into rows with sound keys and rows to set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.operators.numbering import number_rows_by_position
from gatherscope.sources.tables import materialize_table

# Key of each raw table, and whether it may occur only once.
KEYS = {"groups_raw": ("group_id", True), "events_raw": ("group_id", False), "users_raw": ("user_id", True), "venues_raw": ("venue_id", True)}
NULL_KEY = "null key"
REPEATED_KEY = "repeated key"


def judge_rows(raw: DataFrame, key: str, unique: bool) -> DataFrame:
    """The rows of a file scan with a column ``reason``: why a row is to be set aside, or NULL to keep it.

    Of rows that repeat a unique key, the first in the files is kept.  Only keys that do repeat are joined
    to the rows, so the table itself is not shuffled while they are few.
    """
    if not unique:
        return raw.withColumn("reason", F.when(F.col(key).isNull(), NULL_KEY))
    numbered = number_rows_by_position(raw, "_row")
    repeated = numbered.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min("_row").alias("_kept"), F.count("*").alias("_n"))
    joined = numbered.join(repeated.where("_n > 1"), F.col(key) == F.col("_key"), "left")
    reason = F.when(F.col(key).isNull(), NULL_KEY).when(F.col("_row") > F.col("_kept"), REPEATED_KEY)
    return joined.select(*raw.columns, reason.alias("reason"))


def clean_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Store each table's sound rows as ``<name>_clean`` and the others, with their reason, as ``<name>_quarantine``; report their numbers."""
    reports = []
    for name, raw in tables.items():
        judged = judge_rows(raw, *KEYS[name])
        kept = materialize_table(judged.where("reason is null").drop("reason"), f"{name}_clean")
        aside = materialize_table(judged.where("reason is not null"), f"{name}_quarantine")
        reasons = aside.agg(*[F.count_if(F.col("reason") == r).alias(c) for r, c in ((NULL_KEY, "null_key_rows"), (REPEATED_KEY, "repeated_key_rows"))])
        counts = raw.agg(F.count("*").alias("rows_read")).crossJoin(kept.agg(F.count("*").alias("rows_kept"))).crossJoin(reasons)
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
