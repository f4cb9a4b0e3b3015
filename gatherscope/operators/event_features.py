"""Per-event features: RSVP summary, topic matches, timing and venue distance.

The RSVP summary is computed from the event row's own nested ``rsvps`` array
with higher-order functions, so it needs neither an explode nor a shuffle.
Group topics travel to events as one small array per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherscope.functions import great_circle_m, round_half_away, topic_occurs, weekday_name, whole_days_between

POSITIVE_RESPONSES = ("yes", "waitlist")


def _response(r: Column) -> Column:
    return F.lower(r["response"])


def _count_where(arr: Column, pred) -> Column:
    return F.array_size(F.filter(arr, pred)).cast("long")


def rsvp_summary_columns(rsvps: Column, created_at: Column, rsvp_limit: Column) -> list[Column]:
    """RSVP counts and mean response hours from the nested array.

    All columns are NULL for an event without answers (empty or NULL array),
    ``rsvp_limit`` included.
    """
    has_answers = F.coalesce(F.array_size(rsvps) > 0, F.lit(False))

    def timed_hours(r: Column) -> Column:
        return F.timestamp_diff("HOUR", created_at, F.timestamp_millis(r["when"]))

    hours = F.aggregate(
        rsvps,
        F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("n")),
        lambda acc, r: F.when(
            timed_hours(r).isNotNull(),
            F.struct((acc["s"] + timed_hours(r)).alias("s"), (acc["n"] + 1).alias("n")),
        ).otherwise(acc),
    )
    avg_hours = round_half_away(F.try_divide(hours["s"].cast("double"), hours["n"].cast("double")), 2)
    cols = {
        "rsvp_limit": rsvp_limit,
        "rsvps_count": _count_where(rsvps, lambda r: _response(r).isNotNull()),
        "rsvps_yes_count": _count_where(rsvps, lambda r: _response(r) == "yes"),
        "rsvps_no_count": _count_where(rsvps, lambda r: _response(r) == "no"),
        "rsvps_waitlist_count": _count_where(rsvps, lambda r: _response(r) == "waitlist"),
        "avg_response_time_hour": avg_hours,
    }
    return [F.when(has_answers, c).alias(name) for name, c in cols.items()]


def event_rsvp_summary(events: DataFrame, members: DataFrame) -> DataFrame:
    """Per event with at least one answer row: counts by response and mean response hours."""
    answered = events.where(F.array_size("rsvps") > 0)
    summary = answered.select(
        "event_id",
        "group_id",
        "created_at",
        "start_time",
        *rsvp_summary_columns(F.col("rsvps"), F.col("created_at"), F.col("rsvp_limit")),
    )
    joined = summary.join(members.select("event_id", "member_count"), "event_id", "left")
    return joined.select(
        "event_id",
        "group_id",
        "member_count",
        "created_at",
        "start_time",
        "rsvp_limit",
        "rsvps_count",
        "rsvps_yes_count",
        "rsvps_no_count",
        "rsvps_waitlist_count",
        "avg_response_time_hour",
    )


def group_topic_lists(topics: DataFrame) -> DataFrame:
    """(group_id, topic_rows, nr_of_group_topics): a group's lower-cased topic rows, repeats kept.

    NULL topics are dropped from ``topic_rows``; they never occur in any text.
    """
    return topics.groupBy("group_id").agg(
        F.collect_list("topics").alias("topic_rows"),
        F.count_distinct("topics").alias("nr_of_group_topics"),
    )


def topic_match_count(text: Column, topic_rows: Column) -> Column:
    """How many topic rows occur in ``text``; 0 for NULL text or no topics."""
    matches = F.array_size(F.filter(topic_rows, lambda t: F.coalesce(topic_occurs(text, t), F.lit(False))))
    return F.when(text.isNull() | topic_rows.isNull(), F.lit(0)).otherwise(matches).cast("long")


def text_length(text: Column) -> Column:
    return F.length(text).cast("long")


def event_topic_match(events: DataFrame, topics: DataFrame) -> DataFrame:
    lists = group_topic_lists(topics)
    joined = events.select("event_id", "group_id", "name", "description").join(lists, "group_id", "left")
    return joined.select(
        "event_id",
        "group_id",
        text_length(F.col("name")).alias("name_length"),
        text_length(F.col("description")).alias("description_length"),
        F.coalesce(F.col("nr_of_group_topics"), F.lit(0)).cast("long").alias("nr_of_group_topics"),
        topic_match_count(F.col("name"), F.col("topic_rows")).alias("name_topic_match"),
        topic_match_count(F.col("description"), F.col("topic_rows")).alias("description_topic_match"),
    )


def timing_columns() -> list[Column]:
    return [
        (F.col("duration_seconds") / F.lit(60000.0)).alias("duration_minutes"),
        F.hour("start_time").cast("long").alias("hour_of_event"),
        weekday_name(F.col("start_time")).alias("day_of_event"),
        whole_days_between(F.col("created_at"), F.col("start_time")).cast("long").alias("event_prep_time_days"),
    ]


def event_timing(events: DataFrame, ordinals: DataFrame) -> DataFrame:
    base = events.select("event_id", "name", "group_id", "created_at", "start_time", *timing_columns())
    joined = base.join(ordinals, "event_id", "left")
    return joined.select(
        "event_id",
        "name",
        "group_id",
        "created_at",
        "start_time",
        "duration_minutes",
        "hour_of_event",
        "day_of_event",
        "event_prep_time_days",
        "nth_event_of_the_group",
    )


def venue_distance(events: DataFrame, venues: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per event and matching venue row (one row when none matches)."""
    venue_points = venues.where(F.col("venue_id").isNotNull()).select(
        "venue_id", F.col("lat").alias("venue_lat"), F.col("lon").alias("venue_lon")
    )
    group_points = groups.select("group_id", F.col("lat").alias("group_lat"), F.col("lon").alias("group_lon"))
    joined = (
        events.select("event_id", "venue_id", "group_id")
        .join(venue_points, "venue_id", "left")
        .join(group_points, "group_id", "left")
    )
    return joined.select(
        "event_id",
        "venue_id",
        "group_id",
        distance_m(F.col("venue_lat"), F.col("venue_lon"), F.col("group_lat"), F.col("group_lon")).alias(
            "group_to_venue_distance_m"
        ),
    )


def distance_m(venue_lat: Column, venue_lon: Column, group_lat: Column, group_lon: Column) -> Column:
    return round_half_away(great_circle_m(venue_lat, venue_lon, group_lat, group_lon), 2)


def venue_point_lists(venues: DataFrame) -> DataFrame:
    """(venue_id, points): every delivered row of a venue as a (lat, lon) struct."""
    return (
        venues.where(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(F.collect_list(F.struct("lat", "lon")).alias("points"))
    )
