"""Bring the stored marts up to date with a new delivery of events.

Six marts depend on events.  What one event adds to a count doesn't depend on other events, so counts of members, users
and topics are computed for the delivered events alone and added to the stored ones.  Means and early engagement do depend on the others, and
are computed anew for the groups that got events.  Rows of other groups are kept as they are stored, and the event mart, the only one that holds texts, is
added to without being rewritten.

Every mart notes the deliveries it includes in the same step that makes them visible.  A run that
was stopped can therefore be repeated: marts that already include the delivery are passed over.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.operators.engagement import member_engagement
from gatherscope.operators.timeline import event_ordinal
from gatherscope.plans import marts
from gatherscope.plans.staging import Staged, stage_events_responses
from gatherscope.sources.tables import append_delivery, included_deliveries, materialize_table, stored

EVENT_MARTS = (
    "mart_events",
    "mart_groups",
    "mart_groups_user_activity",
    "mart_user_activity",
    "mart_group_activity",
    "mart_topics",
)
COUNTS = ("response_count", "positive_response_count", "event_count")


def with_events(s: Staged, events: DataFrame) -> Staged:
    """The same staging tables with other events and their answers."""
    return replace(s, events=events, responses=stage_events_responses(events))


def store_event_marts(s: Staged, delivery: str, first_joins: DataFrame | None = None) -> None:
    """Build and store the six marts from all events in ``s``, which count as one delivery."""

    def store(df: DataFrame, name: str) -> DataFrame:
        return materialize_table(df, name, deliveries=[delivery])

    stored_events = store(marts.build_mart_events(s, first_joins=first_joins), "mart_events")
    counted = marts.count_events_of_memberships(s)
    store(marts.build_mart_groups(s, stored_events, counted), "mart_groups")
    engagement = store(marts.build_mart_groups_user_activity(marts.build_engagement(s, counted)), "mart_groups_user_activity")
    store(marts.build_mart_user_activity(engagement), "mart_user_activity")
    store(marts.build_mart_group_activity(engagement), "mart_group_activity")
    store(marts.build_mart_topics(s), "mart_topics")


def _same(left: Column, right: Column, *more: tuple[Column, Column]) -> Column:
    condition = left.eqNullSafe(right)
    for a, b in more:
        condition = condition & a.eqNullSafe(b)
    return condition


def _of_groups(df: DataFrame, groups: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose group (a missing one included) is in ``groups``, or isn't, with ``left_anti``."""
    return df.join(groups, df["group_id"].eqNullSafe(groups["touched"]), how)


class Delivery:
    """One delivery of events on its way into the stored marts.

    ``s`` holds all events staged, delivered ones included, and ``delivered`` those that the marts lack.
    """

    def __init__(self, spark: SparkSession, s: Staged, delivered: DataFrame, name: str, first_joins: DataFrame | None = None):
        self.spark, self.name, self.first_joins = spark, name, first_joins
        self.new = with_events(s, delivered)
        self.touched = delivered.select(F.col("group_id").alias("touched")).distinct()
        known = _of_groups(s.groups, self.touched)
        self.all = with_events(replace(s, groups=known), _of_groups(s.events, self.touched))
        self.known, self.memberships = known, _of_groups(s.memberships, self.touched)

    @cached_property
    def gained(self) -> DataFrame:
        """What the delivered events add to the counts of members, without those who gain nothing; two marts read it."""
        gained = member_engagement(self.known, self.memberships, self.new.events).where("user_id is not null")
        return stored(gained.where(" or ".join(f"{count} > 0" for count in COUNTS)), "gained-counts")

    def replace(self, name: str, df: DataFrame) -> None:
        included = included_deliveries(self.spark, name)
        materialize_table(df.select(*self.spark.table(name).columns), name, deliveries=[*included, self.name])

    def mart_events(self) -> None:
        """New events are added; earlier ones are only rewritten if a late event changes their ordinals."""
        stored, ordinals = self.spark.table("mart_events"), event_ordinal(self.all.events)
        rows = marts.build_mart_events(self.new, ordinals, self.first_joins)
        now = ordinals.withColumnRenamed("nth_event_of_the_group", "now")
        moved = stored.select("event_id", "nth_event_of_the_group").join(now, "event_id").where("now != nth_event_of_the_group")
        if moved.isEmpty():
            append_delivery(rows, "mart_events", self.name)
            return
        renumbered = stored.join(now, "event_id", "left").withColumn("nth_event_of_the_group", F.coalesce("now", "nth_event_of_the_group"))
        self.replace("mart_events", renumbered.drop("now").unionByName(rows))

    def mart_groups(self) -> None:
        rows = marts.build_mart_groups(self.all, _of_groups(self.spark.table("mart_events"), self.touched))
        self.replace("mart_groups", _of_groups(self.spark.table("mart_groups"), self.touched, "left_anti").unionByName(rows))

    def _with_gains(self, name: str, gained: DataFrame, keys: list[str], counts: tuple[str, ...]) -> DataFrame:
        """The stored rows with the gains of equal keys added to their counts."""
        stored = self.spark.table(name)
        gained = gained.select(*[F.col(k).alias(f"of_{k}") for k in keys], *[F.col(c).alias(f"more_{c}") for c in counts])
        first, *more = [(stored[k], gained[f"of_{k}"]) for k in keys]
        joined = stored.join(gained, _same(*first, *more), "left")
        return joined.withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in counts})

    def mart_groups_user_activity(self) -> None:
        rows = self._with_gains("mart_groups_user_activity", self.gained, ["group_id", "user_id"], COUNTS)
        self.replace("mart_groups_user_activity", rows.select("group_id", "user_id", *COUNTS, *marts.member_ratios()))

    def mart_user_activity(self) -> None:
        gained = self.gained.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
        rows = self._with_gains("mart_user_activity", gained, ["user_id"], COUNTS)
        self.replace("mart_user_activity", rows.select("user_id", "memberships_count", *COUNTS, *marts.member_ratios()))

    def mart_group_activity(self) -> None:
        """Means of the touched groups' members, whose counts the member mart already has."""
        rows = marts.build_mart_group_activity(_of_groups(self.spark.table("mart_groups_user_activity"), self.touched))
        self.replace("mart_group_activity", _of_groups(self.spark.table("mart_group_activity"), self.touched, "left_anti").unionByName(rows))

    def mart_topics(self) -> None:
        topic_groups = _of_groups(self.new.topics, self.touched).select("topics", "group_id").distinct()
        gained = marts.topic_event_counts(topic_groups, self.new.events)
        self.replace("mart_topics", self._with_gains("mart_topics", gained, ["topics"], ("events_count",)))


def apply_delivery(spark: SparkSession, s: Staged, delivered: DataFrame, delivery: str, first_joins: DataFrame | None = None) -> None:
    """Add ``delivered`` events to the six stored marts, passing over those that already include the delivery.

    ``s`` holds all staged events, delivered ones included.  Marts are updated in the order of ``EVENT_MARTS``, since some read others.
    """
    arriving = Delivery(spark, s, delivered, delivery, first_joins)
    for name in EVENT_MARTS:
        if delivery not in included_deliveries(spark, name):
            update: Callable[[], None] = getattr(arriving, name)
            update()


def delivery_report(spark: SparkSession, groups: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per known group with delivered events: their number, and the group's event count and activity as now stored."""
    counts = delivered.groupBy("group_id").agg(F.count("*").cast("long").alias("new_events"))
    activity = spark.table("mart_group_activity").select("group_id", "response_ratio", "participation_ratio")
    known = groups.select("group_id").join(counts, "group_id").join(spark.table("mart_groups").select("group_id", "event_count"), "group_id", "left")
    return known.join(activity, "group_id", "left").select("group_id", "new_events", "event_count", "response_ratio", "participation_ratio")
