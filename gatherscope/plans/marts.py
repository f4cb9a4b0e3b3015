"""The eight marts, assembled from staging tables and the feature operators.

Each ``build_*`` function is lazy.  Per-event features that need other rows
(members at start, ordinal) are narrow tables joined to the wide event rows
once on ``event_id``; everything else is computed on the event row itself or
from small per-group and per-venue lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherscope.operators import event_features as ef
from gatherscope.operators import group_features as gf
from gatherscope.operators.engagement import member_engagement
from gatherscope.operators.overlap import MAX_BROADCAST_GROUPS, membership_edges, shared_members
from gatherscope.operators.running import row_number_within
from gatherscope.operators.timeline import event_ordinal, members_at_event, stored_membership_event_counts
from gatherscope.plans.staging import Staged
from gatherscope.sources.tables import broadcast_if_small

MART_TABLES = (
    "mart_events",
    "mart_groups",
    "mart_groups_user_activity",
    "mart_user_activity",
    "mart_group_activity",
    "mart_group_similarity",
    "mart_topics",
    "member_history",
)

MART_EVENTS_COLUMNS = [
    "event_id", "name", "created_at", "start_time", "description", "group_id", "group_lat", "group_lon",
    "venue_id", "venue_lat", "venue_lon", "status", "member_count", "rsvp_limit", "rsvps_count",
    "rsvps_yes_count", "rsvps_no_count", "rsvps_waitlist_count", "avg_response_time_hour",
    "rsvps_to_members_ratio", "positive_rspvs_ratio", "group_to_venue_distance_m", "name_length",
    "description_length", "name_topic_match", "description_topic_match", "nr_of_group_topics",
    "duration_minutes", "hour_of_event", "day_of_event", "event_prep_time_days", "nth_event_of_the_group",
]


def build_mart_events(s: Staged, ordinals: DataFrame | None = None, first_joins: DataFrame | None = None) -> DataFrame:
    """One wide row per event (times k*k for a venue delivered k times).

    ``ordinals`` (event_id, nth_event_of_the_group) is needed where ``s`` lacks some of the groups' events.
    ``first_joins`` saves looking for them again where the memberships were used before.

    Groups, venues, ordinals and member counts are looked up for the events'
    keys alone.  Texts and the RSVP summary, which the scan computes, follow in
    one last join on ``event_id``, so answers are never shuffled.
    """
    group_dim = s.groups.select("group_id", F.col("lat").alias("group_lat"), F.col("lon").alias("group_lon")).join(
        ef.group_topic_lists(s.topics), "group_id", "left"
    )
    placed = (
        s.events.select("event_id", "group_id", "venue_id")
        .join(group_dim, "group_id", "left")
        .join(ef.venue_point_lists(s.venues), "venue_id", "left")
        .join(event_ordinal(s.events) if ordinals is None else ordinals, "event_id", "left")
        .join(members_at_event(s.events, s.memberships, first_joins).select("event_id", "member_count"), "event_id", "left")
    )
    details = s.events.select(
        "event_id",
        "name",
        "created_at",
        "start_time",
        "description",
        "status",
        ef.text_length(F.col("name")).alias("name_length"),
        ef.text_length(F.col("description")).alias("description_length"),
        *ef.rsvp_summary_columns(F.col("rsvps"), F.col("created_at"), F.col("rsvp_limit")),
        *ef.timing_columns(),
    )
    matched = details.join(placed, "event_id").select(
        "*",
        ef.topic_match_count(F.col("name"), F.col("topic_rows")).alias("name_topic_match"),
        ef.topic_match_count(F.col("description"), F.col("topic_rows")).alias("description_topic_match"),
    )
    located = matched.withColumn("v_loc", F.explode_outer("points")).withColumn("v_dist", F.explode_outer("points"))
    out = located.withColumns(
        {
            "venue_lat": F.col("v_loc.lat"),
            "venue_lon": F.col("v_loc.lon"),
            "group_to_venue_distance_m": ef.distance_m(
                F.col("v_dist.lat"), F.col("v_dist.lon"), F.col("group_lat"), F.col("group_lon")
            ),
            "nr_of_group_topics": F.coalesce(F.col("nr_of_group_topics"), F.lit(0)).cast("long"),
        }
    )
    ratios = out.select(
        "*",
        F.try_divide(F.col("rsvps_count").cast("double"), F.col("member_count").cast("double")).alias(
            "rsvps_to_members_ratio"
        ),
        F.try_divide(
            (F.col("rsvps_yes_count") + F.col("rsvps_waitlist_count")).cast("double"),
            F.col("rsvps_count").cast("double"),
        ).alias("positive_rspvs_ratio"),
    )
    return ratios.select(*MART_EVENTS_COLUMNS)


# What the group mart needs of the event mart.
EVENT_MEASURES = [
    "event_id", "group_id", "start_time", "name_length", "description_length", "rsvps_to_members_ratio", "positive_rspvs_ratio",
]


def count_events_of_memberships(s: Staged) -> DataFrame:
    """What the group mart and member engagement both need, for jobs that build both."""
    return stored_membership_event_counts(s.memberships, s.events, s.groups)


def build_mart_groups(s: Staged, mart_events: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    # The event mart holds the lengths of the texts; its rows of one event are equal in them.
    measured = mart_events.groupBy("event_id", "group_id").agg(
        *[F.any_value(c).alias(c) for c in ("start_time", "name_length", "description_length")]
    )
    metrics = gf.metrics_of_lengths(s.groups, measured)
    members = gf.group_member_count(s.groups, s.users)
    early = gf.early_engagement(s.groups, s.memberships, s.events, s.responses, counted=counted)
    topics = gf.group_topic_count(s.groups)
    averages = gf.group_rsvp_averages(s.groups, mart_events)
    matches = gf.group_topic_match(s.groups)
    base = s.groups.select("group_id", "name", "description", "city", "lat", "lon")
    joined = (
        base.join(metrics, "group_id", "left")
        .join(members, "group_id", "left")
        .join(early, "group_id", "left")
        .join(topics, "group_id", "left")
        .join(averages, "group_id", "left")
        .join(matches, "group_id", "left")
    )

    def share(c: str):
        return F.try_divide(F.col(c).cast("double"), F.col("member_count").cast("double"))

    return joined.select(
        "group_id", "name", "description", "city", "lat", "lon",
        "group_name_length", "group_description_length", "event_count", "event_name_length_avg",
        "event_description_length_avg", "group_active_time", "events_per_month", "member_count",
        "active_respondents", "active_participants",
        share("active_respondents").alias("active_respondents_ratio"),
        share("active_participants").alias("active_participants_ratio"),
        "number_of_topics", "rsvps_to_members_ratio_avg", "positive_rspvs_ratio_avg",
        "group_name_topic_match", "group_description_topic_match",
    )


def member_ratios() -> list[Column]:
    return [
        F.try_divide(F.col("response_count").cast("double"), F.col("event_count").cast("double")).alias(
            "response_ratio"
        ),
        F.try_divide(F.col("positive_response_count").cast("double"), F.col("event_count").cast("double")).alias(
            "participation_ratio"
        ),
    ]


def build_mart_groups_user_activity(engagement: DataFrame) -> DataFrame:
    return engagement.select(
        "group_id",
        "user_id",
        "response_count",
        "positive_response_count",
        "event_count",
        *member_ratios(),
    )


def build_mart_user_activity(engagement: DataFrame) -> DataFrame:
    per_user = engagement.groupBy("user_id").agg(
        F.count_if(F.col("user_id").isNotNull()).cast("long").alias("memberships_count"),
        F.sum("response_count").cast("long").alias("response_count"),
        F.sum("positive_response_count").cast("long").alias("positive_response_count"),
        F.sum("event_count").cast("long").alias("event_count"),
    )
    return per_user.select(
        "user_id",
        "memberships_count",
        "response_count",
        "positive_response_count",
        "event_count",
        *member_ratios(),
    )


def build_mart_group_activity(engagement: DataFrame) -> DataFrame:
    ratios = build_mart_groups_user_activity(engagement)
    return ratios.groupBy("group_id").agg(
        F.avg("response_ratio").alias("response_ratio"),
        F.avg("participation_ratio").alias("participation_ratio"),
        F.count("user_id").cast("long").alias("members_count"),
    )


def build_mart_group_similarity(s: Staged) -> DataFrame:
    return _with_names(shared_members(gf.group_member_count(s.groups, s.users), s.users), s.groups)


def _with_names(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Look up both groups of each pair in memory, so that their texts are never shuffled or sorted."""
    groups = broadcast_if_small(groups.select("group_id", "name", "topics", "link"), MAX_BROADCAST_GROUPS)
    first = groups.select(F.col("group_id"), F.col("name").alias("group_name"), F.col("topics").alias("group_topics"))
    other = groups.select(
        F.col("group_id").alias("other_group"),
        F.col("name").alias("other_group_name"),
        F.col("topics").alias("other_group_topics"),
        F.col("link").alias("other_group_link"),
    )
    joined = pairs.join(first, "group_id", "left").join(other, "other_group", "left")
    return joined.select(
        "group_id",
        "group_name",
        "group_topics",
        "member_count",
        "other_group",
        "other_group_name",
        "other_group_topics",
        "other_group_link",
        "shared_users",
        "similarity_percentage",
    )


def order_group_similarity(df: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Readers' order: a stored Parquet table keeps no row order, so the sort is applied on read.

    With ``groups``, from which the table was built, only the pairs are sorted, and names and topics are looked up again.
    """
    order = [F.col("group_id").asc_nulls_first(), F.col("shared_users").desc(), F.col("other_group")]
    if groups is None or groups.count() != groups.select("group_id").distinct().count() or groups.count() > MAX_BROADCAST_GROUPS:
        return df.orderBy(*order)
    pairs = df.select("group_id", "other_group", "member_count", "shared_users", "similarity_percentage").orderBy(*order)
    # Spark drops a sort right below a join, but not one below a generator.
    kept = pairs.select(F.inline(F.array(F.struct(*pairs.columns))))
    return _with_names(kept, groups).select(*df.columns)


def topic_event_counts(topic_groups: DataFrame, events: DataFrame) -> DataFrame:
    """(topics, group_count, events_count) from distinct (topics, group_id)."""
    group_events = events.groupBy("group_id").agg(F.count("*").alias("n_events"))
    return (
        topic_groups.join(group_events, "group_id", "left")
        .groupBy("topics")
        .agg(
            F.count("group_id").cast("long").alias("group_count"),
            F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("events_count"),
        )
    )


def build_mart_topics(s: Staged) -> DataFrame:
    """Reach of each topic, aggregated per (topic, group) first so nothing is multiplied.

    The NULL topic is a topic of its own; joins on the topic are NULL-safe.
    """
    topic_groups = s.topics.select("topics", "group_id").distinct()
    per_topic = topic_event_counts(topic_groups, s.events)
    # Members are brought together first, since they have fewer groups than topics; their topics are then told apart in place.
    lists = topic_groups.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(F.collect_list(F.struct("topics")).alias("listed"))
    edges = membership_edges(s.users).repartition("user_id")
    topic_users = (
        edges.join(broadcast_if_small(lists, MAX_BROADCAST_GROUPS), "group_id")
        .select("user_id", F.inline("listed"))
        .distinct()
        .groupBy("topics")
        .agg(F.count("*").cast("long").alias("users_count"))
    )
    joined = per_topic.join(topic_users, per_topic["topics"].eqNullSafe(topic_users["topics"]), "left")
    return joined.select(
        per_topic["topics"],
        "group_count",
        F.coalesce(F.col("users_count"), F.lit(0)).cast("long").alias("users_count"),
        "events_count",
    )


def build_member_history(memberships: DataFrame) -> DataFrame:
    rows = memberships.select("group_id", "user_id", "joined_at")
    numbered = row_number_within(rows, ["group_id"], ["joined_at", "user_id"], "member_count")
    return numbered.select("group_id", "user_id", "joined_at", F.col("member_count").cast("long"))


def order_member_history(df: DataFrame) -> DataFrame:
    """Readers' order, applied on read like ``order_group_similarity``."""
    return df.orderBy(
        F.col("group_id").asc_nulls_first(), F.col("joined_at").asc_nulls_first(), F.col("member_count")
    )


def build_engagement(s: Staged, counted: DataFrame | None = None) -> DataFrame:
    return member_engagement(s.groups, s.memberships, s.events, counted)
