"""Member engagement: answers and eligible events after joining, per group and member.

Answers are counted from the answer side: each answer joins the answering
user's membership rows in the event's group on (group_id, user_id), keeping
pairs where the event starts after the join.  The number of eligible events
comes from the membership timeline (``n_dated - k`` for the earliest join), so
members are never multiplied by events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.operators.event_features import POSITIVE_RESPONSES
from gatherscope.operators.timeline import stored_membership_event_counts


def event_answers(events: DataFrame) -> DataFrame:
    """(event_id, group_id, created_at, start_time, user_id, responded_at, response): one row per RSVP element."""
    flat = events.select("event_id", "group_id", "created_at", "start_time", F.explode("rsvps").alias("r"))
    return flat.select(
        "event_id",
        "group_id",
        "created_at",
        "start_time",
        F.col("r.user_id").alias("user_id"),
        F.timestamp_millis(F.col("r.when")).alias("responded_at"),
        F.lower(F.col("r.response")).alias("response"),
    )


def member_engagement(groups: DataFrame, memberships: DataFrame, events: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``counted`` is the stored ``membership_event_counts`` of the same tables, if there is one already."""
    counted = stored_membership_event_counts(memberships, events, groups) if counted is None else counted
    eligible = counted.groupBy("group_id", "user_id").agg(
        (F.max("n_dated") - F.min("k")).cast("long").alias("event_count")
    )

    joins = counted.where(F.col("joined_at").isNotNull()).select("group_id", "user_id", "joined_at")
    answers = event_answers(events).where(
        F.col("group_id").isNotNull() & F.col("start_time").isNotNull() & F.col("user_id").isNotNull() & F.col("response").isNotNull()
    )
    # Only whether an answer is positive is shuffled, not its text.
    answers = answers.select("group_id", "user_id", "start_time", F.col("response").isin(*POSITIVE_RESPONSES).alias("positive"))
    paired = answers.join(joins, ["group_id", "user_id"], "inner").where(F.col("start_time") > F.col("joined_at"))
    answered = paired.groupBy("group_id", "user_id").agg(
        F.count("*").alias("response_count"),
        F.count_if("positive").alias("positive_response_count"),
    )

    members = eligible.join(answered, ["group_id", "user_id"], "left").select(
        "group_id",
        "user_id",
        F.coalesce(F.col("response_count"), F.lit(0)).cast("long").alias("response_count"),
        F.coalesce(F.col("positive_response_count"), F.lit(0)).cast("long").alias("positive_response_count"),
        "event_count",
    )
    memberless = groups.select("group_id").join(counted.select("group_id"), "group_id", "left_anti").select(
        "group_id",
        F.lit(None).cast("long").alias("user_id"),
        F.lit(0).cast("long").alias("response_count"),
        F.lit(0).cast("long").alias("positive_response_count"),
        F.lit(0).cast("long").alias("event_count"),
    )
    return members.unionByName(memberless)
