"""Column checks: each returns its violations as a DataFrame; an empty result is a pass.

``run_data_checks`` runs the project's nine live checks and reports one row
per check.  Only failure counts ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.plans.staging import load_staged
from gatherscope.sources.raw import read_raw_table

# Responses an RSVP may hold after lower-casing.
ACCEPTED_RESPONSES = ("yes", "no", "waitlist")


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, with all their columns."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str, count_name: str) -> DataFrame:
    """Non-NULL keys of ``child`` matching no ``parent`` row, with the child rows holding them."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    orphans = child.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.groupBy(column).agg(F.count("*").alias(count_name))


def accepted_values(df: DataFrame, column: str, values: Iterable[str], count_name: str = "n_rows") -> DataFrame:
    """Non-NULL values outside ``values`` (compared exactly), with their row counts."""
    allowed = list(values)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(column)
        .agg(F.count("*").alias(count_name))
    )


def _report(check_type: str, table: str, column: str, failures: DataFrame) -> DataFrame:
    """One report row from a single-row failures count."""
    return failures.select(
        F.lit(check_type).alias("check_type"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_report(df: DataFrame, table: str, column: str) -> DataFrame:
    failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
    return _report("not_null", table, column, failures)


def unique_report(df: DataFrame, table: str, column: str) -> DataFrame:
    failures = unique(df, column, "_n").agg(F.count("*").alias("failures"))
    return _report("unique", table, column, failures)


def run_data_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine live checks; a failing check never stops the others."""
    s = load_staged(spark, source_dir)
    raw_events = read_raw_table(spark, source_dir, "events_raw")
    keyed = [
        (s.events, "stg_events", "event_id"),
        (s.groups, "stg_groups", "group_id"),
        (s.users, "stg_users", "user_id"),
        (s.venues, "stg_venues", "venue_id"),
    ]
    reports = []
    for df, table, column in keyed:
        reports.append(not_null_report(df, table, column))
        reports.append(unique_report(df, table, column))
    reports.append(not_null_report(raw_events, "events_raw", "group_id"))
    return reduce(DataFrame.unionByName, reports)
