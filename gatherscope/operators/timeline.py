"""Point-in-time questions answered with one sorted timeline per group.

"How many members did the group have when this event started?" and "how many
of the group's events start after this join?" are range joins (members x
events per group).  Here both become running sums over a timeline that merges
events and joins of a group in time order, computed with the skew-safe
``running_total`` so that one huge group is split across many tasks.

On ties, events sort before joins: a join at the very start of an event is not
a member for it, and an event starting at the instant of a join is not after it.
Row ids come last in the order: they change no count, but let many joins at one
instant be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.operators.running import row_number_within, running_total
from gatherscope.sources.tables import stored


def known_group_ids(groups: DataFrame) -> DataFrame:
    return groups.select("group_id").where(F.col("group_id").isNotNull())


def event_ordinal(events: DataFrame) -> DataFrame:
    """(event_id, nth_event_of_the_group): position by creation time within the group.

    NULL group_id forms one group and NULL created_at sorts first; event_id breaks ties.
    """
    narrow = events.select("event_id", "group_id", "created_at")
    ranked = row_number_within(narrow, ["group_id"], ["created_at", "event_id"], "nth_event_of_the_group")
    return ranked.select("event_id", F.col("nth_event_of_the_group").cast("long"))


def stored_first_joins(memberships: DataFrame) -> DataFrame:
    """(group_id, user_id, t): each member's first join, as a written copy, since running totals read their input several times."""
    first_joins = (
        memberships.where(F.col("group_id").isNotNull() & F.col("joined_at").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("group_id", "user_id")
        .agg(F.min("joined_at").alias("t"))
    )
    return stored(first_joins, "first-joins")


def members_at_event(events: DataFrame, memberships: DataFrame, first_joins: DataFrame | None = None) -> DataFrame:
    """(event_id, group_id, start_time, member_count) for events with an earlier member.

    Only each user's first join per group matters for a distinct count, so
    memberships are reduced to it before entering the timeline, unless ``first_joins`` already holds these.
    """
    first_joins = stored_first_joins(memberships) if first_joins is None else first_joins
    first_joins = first_joins.select("group_id", "t", F.lit(1).alias("kind"), F.lit(1).alias("w"), F.col("user_id").alias("row_id"))
    starts = events.where(F.col("group_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "group_id", F.col("start_time").alias("t"), F.lit(0).alias("kind"), F.lit(0).alias("w"), F.col("event_id").alias("row_id")
    )
    timeline = starts.unionByName(first_joins)
    counted = running_total(timeline, ["group_id"], ["t", "kind", "row_id"], "w", "member_count")
    return counted.where((F.col("kind") == 0) & (F.col("member_count") > 0)).select(
        F.col("row_id").alias("event_id"), "group_id", F.col("t").alias("start_time"), F.col("member_count").cast("long")
    )


def dated_event_positions(events: DataFrame) -> DataFrame:
    """(group_id, pos, event_id, start_time): dated events numbered 1..N by start time within the group."""
    dated = events.where(F.col("group_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "group_id", "start_time", "event_id"
    )
    ranked = row_number_within(dated, ["group_id"], ["start_time", "event_id"], "pos")
    return ranked.select("group_id", F.col("pos").cast("long"), "event_id", "start_time")


def dated_event_totals(events: DataFrame) -> DataFrame:
    """(group_id, n_dated): events with a start time per group."""
    return (
        events.where(F.col("group_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("group_id")
        .agg(F.count("*").alias("n_dated"))
    )


def membership_event_counts(memberships: DataFrame, events: DataFrame, groups: DataFrame) -> DataFrame:
    """Each membership row of a known group with ``k`` and ``n_dated``.

    ``k`` is the number of the group's dated events starting at or before the
    join, so events ``k+1..n_dated`` (by start time) are exactly those strictly
    after it.  A NULL join time pairs with no event: ``k = n_dated``.
    Repeated membership rows stay separate.
    """
    known = memberships.join(known_group_ids(groups), "group_id", "left_semi").select("group_id", "user_id", "joined_at")
    totals = dated_event_totals(events)

    starts = events.where(F.col("group_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "group_id",
        F.col("start_time").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(1).alias("w"),
        F.lit(None).cast("long").alias("user_id"),
    )
    joins = known.where(F.col("joined_at").isNotNull()).select(
        "group_id", F.col("joined_at").alias("t"), F.lit(1).alias("kind"), F.lit(0).alias("w"), "user_id"
    )
    counted = running_total(starts.unionByName(joins), ["group_id"], ["t", "kind", "user_id"], "w", "k")
    dated_rows = counted.where(F.col("kind") == 1).select("group_id", "user_id", F.col("t").alias("joined_at"), F.col("k").cast("long"))
    undated_rows = known.where(F.col("joined_at").isNull()).select(
        "group_id", "user_id", "joined_at", F.lit(None).cast("long").alias("k")
    )
    rows = dated_rows.unionByName(undated_rows).join(totals, "group_id", "left")
    n = F.coalesce(F.col("n_dated"), F.lit(0)).cast("long")
    return rows.select("group_id", "user_id", "joined_at", F.coalesce(F.col("k"), n).alias("k"), n.alias("n_dated"))


def stored_membership_event_counts(memberships: DataFrame, events: DataFrame, groups: DataFrame) -> DataFrame:
    """The same as a written copy, for steps that read it several times."""
    return stored(membership_event_counts(memberships, events, groups), "memberships")
