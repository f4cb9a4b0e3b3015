"""Staging: the seven cleaned tables every mart is built from.

Each function is a pure DataFrame transformation.  ``stage_all`` wires them
together from the raw exports; ``staged_from_tables`` reads stored staging
tables instead, so that marts built in one run share one event numbering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.functions import clean_hometown, epoch_ms_to_timestamp, strip_tags
from gatherscope.operators.numbering import number_rows_by_position
from gatherscope.sources.raw import RawSources, load_raw_sources

STAGING_TABLES = (
    "stg_events",
    "stg_events_responses",
    "stg_groups",
    "stg_groups_topics",
    "stg_users",
    "stg_users_memberships",
    "stg_venues",
)


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Number every delivered event 1..N, strip tags and convert epochs.

    Identical rows keep separate numbers.  The number is the row's position in
    the export, so every job reading the same files agrees on it.
    """
    numbered = number_rows_by_position(raw_events, "event_id")
    return numbered.select(
        F.col("event_id").cast("long").alias("event_id"),
        "group_id",
        "name",
        strip_tags(F.col("description")).alias("description"),
        epoch_ms_to_timestamp(F.col("created")).alias("created_at"),
        epoch_ms_to_timestamp(F.col("time")).alias("start_time"),
        F.col("duration").alias("duration_seconds"),
        "rsvp_limit",
        "venue_id",
        "status",
        "rsvps",
    )


def stage_events_responses(stg_events: DataFrame) -> DataFrame:
    """One row per RSVP element; events with an empty or NULL array give none."""
    flat = stg_events.select("event_id", "rsvp_limit", F.explode("rsvps").alias("r"))
    return flat.select(
        "event_id",
        F.col("r.user_id").alias("user_id"),
        epoch_ms_to_timestamp(F.col("r.when")).alias("responded_at"),
        F.lower(F.col("r.response")).alias("response"),
        F.col("r.guests").alias("guests"),
        "rsvp_limit",
    )


def stage_groups(raw_groups: DataFrame) -> DataFrame:
    return raw_groups.select(
        "group_id",
        "name",
        strip_tags(F.col("description")).alias("description"),
        "link",
        epoch_ms_to_timestamp(F.col("created")).alias("created_at"),
        "city",
        "lat",
        "lon",
        "topics",
    )


def stage_groups_topics(stg_groups: DataFrame) -> DataFrame:
    """One row per topic element, lower-cased; repeats and NULL elements stay."""
    return stg_groups.select("group_id", F.explode(F.transform("topics", F.lower)).alias("topics"))


def stage_users(raw_users: DataFrame) -> DataFrame:
    return raw_users.select(
        "user_id",
        F.upper(F.col("country")).alias("country"),
        "city",
        "hometown",
        clean_hometown(F.col("hometown")).alias("hometown_cleaned"),
        "memberships",
    )


def stage_users_memberships(stg_users: DataFrame) -> DataFrame:
    flat = stg_users.select("user_id", F.explode("memberships").alias("m"))
    return flat.select(
        "user_id",
        F.col("m.group_id").alias("group_id"),
        epoch_ms_to_timestamp(F.col("m.joined")).alias("joined_at"),
    )


def stage_venues(raw_venues: DataFrame) -> DataFrame:
    return raw_venues.select(
        "venue_id",
        "name",
        "city",
        F.upper(F.col("country")).alias("country"),
        "lat",
        "lon",
    )


@dataclass(frozen=True)
class Staged:
    """The staging tables as lazy DataFrames sharing one event numbering."""

    events: DataFrame
    responses: DataFrame
    groups: DataFrame
    topics: DataFrame
    users: DataFrame
    memberships: DataFrame
    venues: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "stg_events": self.events,
            "stg_events_responses": self.responses,
            "stg_groups": self.groups,
            "stg_groups_topics": self.topics,
            "stg_users": self.users,
            "stg_users_memberships": self.memberships,
            "stg_venues": self.venues,
        }


def stage_all(raw: RawSources) -> Staged:
    events = stage_events(raw.events)
    groups = stage_groups(raw.groups)
    users = stage_users(raw.users)
    return Staged(
        events=events,
        responses=stage_events_responses(events),
        groups=groups,
        topics=stage_groups_topics(groups),
        users=users,
        memberships=stage_users_memberships(users),
        venues=stage_venues(raw.venues),
    )


def load_staged(spark: SparkSession, source_dir: str) -> Staged:
    """Stage the raw exports found in ``source_dir``."""
    return stage_all(load_raw_sources(spark, source_dir))


def staged_from_tables(spark: SparkSession, database: str | None = None) -> Staged:
    """The stored staging tables, read by name."""

    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}" if database else name)

    return Staged(
        events=table("stg_events"),
        responses=table("stg_events_responses"),
        groups=table("stg_groups"),
        topics=table("stg_groups_topics"),
        users=table("stg_users"),
        memberships=table("stg_users_memberships"),
        venues=table("stg_venues"),
    )
