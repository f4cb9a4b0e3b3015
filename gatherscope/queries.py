"""Entry points: one function per job, each taking (spark, source_dir).

``source_dir`` is the folder holding the raw exports (``groups_raw.parquet``,
``events_raw.parquet``, ``users_raw.parquet``, ``venues_raw.parquet``).  Each
function returns a lazy DataFrame; jobs whose definition includes storing a
table write it first and return the stored table read back by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.operators import event_features as ef
from gatherscope.operators import group_features as gf
from gatherscope.operators.overlap import most_similar
from gatherscope.operators.overlap import shared_members as _shared_members
from gatherscope.operators.timeline import event_ordinal, stored_first_joins
from gatherscope.operators.timeline import members_at_event as _members_at_event
from gatherscope.plans import approximate, attendees, checks, cleaning, deliveries, history, marts, places, reminders, reports, suggestions, survival, themes
from gatherscope.plans.staging import Staged, load_staged
from gatherscope.session import scratch_path, use_utc
from gatherscope.streaming import jobs as streams
from gatherscope.sources.raw import RAW_SCHEMAS, read_raw_table
from gatherscope.sources.tables import materialize_table, stored


def _staged(spark: SparkSession, source_dir: str) -> Staged:
    use_utc(spark)
    return load_staged(spark, source_dir)


# Staging ----------------------------------------------------------------------------------------


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).events


def stg_events_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).responses


def stg_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).groups


def stg_groups_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).topics


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).users


def stg_users_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).memberships


def stg_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).venues


# Feature tables -----------------------------------------------------------------------------------


def members_at_event(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return _members_at_event(s.events, s.memberships)


def event_rsvp_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return ef.event_rsvp_summary(s.events, _members_at_event(s.events, s.memberships))


def venue_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return ef.venue_distance(s.events, s.venues, s.groups)


def event_topic_match(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return ef.event_topic_match(s.events, s.topics)


def event_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return ef.event_timing(s.events, event_ordinal(s.events))


def group_event_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return gf.group_event_metrics(s.groups, s.events)


def group_member_count(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return gf.group_member_count(s.groups, s.users)


def group_topic_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return gf.group_topic_count(_staged(spark, source_dir).groups)


def group_rsvp_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return gf.group_rsvp_averages(s.groups, marts.build_mart_events(s))


def group_topic_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return gf.group_topic_match(_staged(spark, source_dir).groups)


def early_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return gf.early_engagement(s.groups, s.memberships, s.events, s.responses)


def member_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.build_engagement(_staged(spark, source_dir))


def shared_members(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return _shared_members(gf.group_member_count(s.groups, s.users), s.users)


# Marts: each is stored as a table under its name ------------------------------------------------------


def mart_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_table(marts.build_mart_events(_staged(spark, source_dir)), "mart_events")


def mart_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return materialize_table(marts.build_mart_groups(s, marts.build_mart_events(s)), "mart_groups")


def mart_groups_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    engagement = marts.build_engagement(_staged(spark, source_dir))
    return materialize_table(marts.build_mart_groups_user_activity(engagement), "mart_groups_user_activity")


def mart_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    engagement = marts.build_engagement(_staged(spark, source_dir))
    return materialize_table(marts.build_mart_user_activity(engagement), "mart_user_activity")


def mart_group_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    engagement = marts.build_engagement(_staged(spark, source_dir))
    return materialize_table(marts.build_mart_group_activity(engagement), "mart_group_activity")


def mart_group_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return marts.order_group_similarity(materialize_table(marts.build_mart_group_similarity(s), "mart_group_similarity"), s.groups)


def mart_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialize_table(marts.build_mart_topics(_staged(spark, source_dir)), "mart_topics")


def member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    built = marts.build_member_history(_staged(spark, source_dir).memberships)
    return marts.order_member_history(materialize_table(built, "member_history"))


# Data checks -------------------------------------------------------------------------------------


def run_data_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return checks.run_data_checks(spark, source_dir)


def check_not_null_venue_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.not_null(_staged(spark, source_dir).venues, "venue_id")


def check_unique_venue_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unique(_staged(spark, source_dir).venues, "venue_id", "n_rows")


def check_event_venue_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return checks.relationships(s.events, "venue_id", s.venues, "venue_id", "n_events")


def check_membership_group_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return checks.relationships(s.memberships, "group_id", s.groups, "group_id", "n_memberships")


def check_rsvp_user_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return checks.relationships(s.responses, "user_id", s.users, "user_id", "n_answers")


def check_response_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.accepted_values(_staged(spark, source_dir).responses, "response", checks.ACCEPTED_RESPONSES, "n_rows")


# Reports ---------------------------------------------------------------------------------------


def hometown_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hometown_summary(_staged(spark, source_dir))


def duplicate_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_raw_events(read_raw_table(spark, source_dir, "events_raw"))


def response_time_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.response_time_by_group(_staged(spark, source_dir))


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_staged(spark, source_dir))


def country_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.country_engagement(_staged(spark, source_dir))


def group_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.group_retention_cohorts(_staged(spark, source_dir))


def topic_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.topic_cooccurrence(_staged(spark, source_dir))


def late_answer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_answer_share(_staged(spark, source_dir))


def user_topic_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_topic_affinity(_staged(spark, source_dir))


def monthly_membership_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_membership_growth(_staged(spark, source_dir))


def event_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.event_fill_rate(_staged(spark, source_dir))


def venue_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.venue_usage(_staged(spark, source_dir))


def venue_capacity_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.venue_capacity_pressure(_staged(spark, source_dir))


def venue_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.venue_double_bookings(_staged(spark, source_dir))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_active_users(_staged(spark, source_dir))


def city_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.city_activity(_staged(spark, source_dir))


def top_groups_per_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return reports.top_groups_per_topic(s, gf.group_member_count(s.groups, s.users))


def top_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir)
    return most_similar(gf.group_member_count(s.groups, s.users), s.users, 5)


def frequent_co_attendees(spark: SparkSession, source_dir: str) -> DataFrame:
    return reminders.frequent_co_attendees(_staged(spark, source_dir))


def group_topic_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return suggestions.group_topic_suggestions(_staged(spark, source_dir))


def event_attendee_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return attendees.event_attendee_list(_staged(spark, source_dir))


def upcoming_event_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    return reminders.upcoming_event_digest(_staged(spark, source_dir))


def town_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.town_directory(_staged(spark, source_dir))


def nearest_venues(spark: SparkSession, source_dir: str) -> DataFrame:
    return places.nearest_venues(_staged(spark, source_dir))


def member_survival_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    return survival.member_survival_curves(_staged(spark, source_dir))


def frequent_topic_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return themes.frequent_topic_sets(_staged(spark, source_dir))


def group_churn_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.group_churn_signals(_staged(spark, source_dir))


def group_recommendations_by_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.group_recommendations_by_overlap(_staged(spark, source_dir))


# Group graph ------------------------------------------------------------------------------------


# Approximate answers and samples ----------------------------------------------------------------


def approx_topic_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_topic_reach(_staged(spark, source_dir))


def approx_distinct_answerers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_answerers(_staged(spark, source_dir))


def approx_response_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_response_time_quantiles(_staged(spark, source_dir))


def approx_group_jaccard(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_group_jaccard(_staged(spark, source_dir))


def sample_answers_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.sample_answers_per_group(_staged(spark, source_dir))


# Streams: each run reads the export as a stream into fresh output and checkpoint folders ----------


def _stream_run(spark: SparkSession, source_dir: str, table: str, name: str, run) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, name)
    return run(spark, f"{source_dir.rstrip('/')}/{table}.parquet", f"{root}/output", f"{root}/checkpoint")


def stream_member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_run(spark, source_dir, "users_raw", "stream_member_history", streams.run_member_history)


def stream_group_answer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_run(spark, source_dir, "events_raw", "stream_group_answer_totals", streams.run_group_answer_totals)


def stream_hourly_answer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_run(spark, source_dir, "events_raw", "stream_hourly_answer_counts", streams.run_hourly_answer_counts)


def stream_group_membership_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_run(
        spark, source_dir, "users_raw", "stream_group_membership_totals", streams.run_group_membership_totals
    )


def stream_full_event_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_run(spark, source_dir, "events_raw", "stream_full_event_alerts", streams.run_full_event_alerts)


def stream_answer_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream_run(spark, source_dir, "events_raw", "stream_answer_bursts", streams.run_answer_bursts)


# Models -----------------------------------------------------------------------------------------


def answer_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.answer_history_features(_staged(spark, source_dir))


# Whole-project jobs ------------------------------------------------------------------------------


def clean_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_tables(spark, {name: read_raw_table(spark, source_dir, name) for name in RAW_SCHEMAS})


# Creation time at which the newest delivery of events in an export begins.
NEWEST_DELIVERY = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def apply_events_delivery(spark: SparkSession, source_dir: str, since: dt.datetime = NEWEST_DELIVERY) -> DataFrame:
    """Store the marts of the events created before ``since``, then add the others as one delivery."""
    s = _staged(spark, source_dir)
    is_new = F.coalesce(F.col("created_at") >= F.lit(since), F.lit(False))
    delivered = s.events.where(is_new)
    first_joins = stored_first_joins(s.memberships)
    deliveries.store_event_marts(deliveries.with_events(s, s.events.where(~is_new)), "earlier", first_joins)
    deliveries.apply_delivery(spark, s, delivered, f"since-{since:%Y-%m-%d}", first_joins)
    return deliveries.delivery_report(spark, s.groups, delivered)
