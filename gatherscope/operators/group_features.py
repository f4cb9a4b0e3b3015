"""Per-group features: event activity, members, topics, RSVP averages, early engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.functions import round_half_away, whole_days_between
from gatherscope.operators.event_features import POSITIVE_RESPONSES, text_length, topic_match_count
from gatherscope.operators.overlap import membership_edges
from gatherscope.operators.timeline import dated_event_positions, stored_membership_event_counts
from gatherscope.sources.tables import stored

EARLY_EVENT_ROWS = 5


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def group_event_metrics(groups: DataFrame, events: DataFrame) -> DataFrame:
    lengths = [text_length(F.col(c)).alias(f"{c}_length") for c in ("name", "description")]
    return metrics_of_lengths(groups, events.select("group_id", "start_time", *lengths))


def metrics_of_lengths(groups: DataFrame, events: DataFrame) -> DataFrame:
    """The same from (group_id, start_time, name_length, description_length), one row per event."""
    per_group = events.groupBy("group_id").agg(
        F.count("*").alias("event_count"),
        F.avg("name_length").alias("name_avg"),
        F.avg("description_length").alias("description_avg"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    joined = groups.select("group_id", "name", "description").join(per_group, "group_id", "left")
    active = whole_days_between(F.col("first_start"), F.col("last_start")).cast("long")
    event_count = F.coalesce(F.col("event_count"), F.lit(0)).cast("long")
    return joined.select(
        "group_id",
        text_length(F.col("name")).alias("group_name_length"),
        text_length(F.col("description")).alias("group_description_length"),
        event_count.alias("event_count"),
        round_half_away(F.col("name_avg"), 2).alias("event_name_length_avg"),
        round_half_away(F.col("description_avg"), 2).alias("event_description_length_avg"),
        active.alias("group_active_time"),
        (F.try_divide(event_count.cast("double"), active.cast("double")) * 30).alias("events_per_month"),
    )


def group_member_count(groups: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct members per known group, 0 when none.

    Distinct (user, group) edges come from each user's own row, so counting
    them needs one shuffle with map-side partial counts.
    """
    counts = membership_edges(users).groupBy("group_id").agg(F.count("*").alias("member_count"))
    return groups.select("group_id").join(counts, "group_id", "left").select("group_id", _zero("member_count"))


def own_topic_rows(topics: Column) -> Column:
    """The group's topics as staged rows: lower-cased, repeats kept."""
    return F.transform(topics, lambda t: F.lower(t))


def group_topic_count(groups: DataFrame) -> DataFrame:
    """Distinct non-NULL lower-cased topics of each group, read from its own array (no shuffle)."""
    rows = own_topic_rows(F.col("topics"))
    distinct_topics = F.array_size(F.array_distinct(F.filter(rows, lambda t: t.isNotNull())))
    return groups.select(
        "group_id",
        F.when(F.col("topics").isNull(), F.lit(0)).otherwise(distinct_topics).cast("long").alias("number_of_topics"),
    )


def group_topic_match(groups: DataFrame) -> DataFrame:
    rows = F.filter(own_topic_rows(F.col("topics")), lambda t: t.isNotNull())
    return groups.select(
        "group_id",
        topic_match_count(F.col("name"), rows).alias("group_name_topic_match"),
        topic_match_count(F.col("description"), rows).alias("group_description_topic_match"),
    )


def group_rsvp_averages(groups: DataFrame, mart_events: DataFrame) -> DataFrame:
    means = mart_events.groupBy("group_id").agg(
        F.avg("rsvps_to_members_ratio").alias("rsvps_to_members_ratio_avg"),
        F.avg("positive_rspvs_ratio").alias("positive_rspvs_ratio_avg"),
    )
    return groups.select("group_id").join(means, "group_id", "left")


def early_engagement(
    groups: DataFrame, memberships: DataFrame, events: DataFrame, responses: DataFrame, rows: int = EARLY_EVENT_ROWS, counted: DataFrame | None = None
) -> DataFrame:
    """Members who answered (and answered positively) within their first ``rows`` event rows after joining.

    Each membership row needs at most its next ``rows`` events, found by
    position: a join preceded by ``k`` of the group's events is followed by
    events ``k+1..k+rows``.  These are only listed for members who answered one of them.
    ``counted`` is the stored ``membership_event_counts`` of the same tables, if there is one already.
    """
    member = ["group_id", "user_id"]
    counted = stored_membership_event_counts(memberships, events, groups) if counted is None else counted
    counted = counted.drop("joined_at")
    spans = counted.where("k < n_dated").groupBy(*member).agg(F.min("k").alias("least"), F.max("k").alias("most"))
    answers = responses.select("event_id", "user_id", "response").join(dated_event_positions(events).drop("start_time"), "event_id")
    answers = answers.join(spans, member).where((F.col("pos") > F.col("least")) & (F.col("pos") <= F.col("most") + rows))
    answers = stored(answers.select(*member, "pos", "response"), "early-answers")
    counted = counted.join(answers.select(*member).distinct(), member, "left_semi")
    positions = F.when(
        F.col("k") < F.col("n_dated"),
        F.sequence(F.col("k") + 1, F.least(F.col("k") + rows, F.col("n_dated"))),
    )
    with_answers = counted.select(*member, F.explode_outer(positions).alias("pos")).join(answers, [*member, "pos"], "left")

    order = Window.partitionBy(*member).orderBy("pos", F.col("response").asc_nulls_first())
    kept = with_answers.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= rows)
    per_member = kept.groupBy(*member).agg(
        F.max(F.col("response").isNotNull().cast("int")).alias("responded"),
        F.max(F.coalesce(F.col("response").isin(*POSITIVE_RESPONSES), F.lit(False)).cast("int")).alias("positive"),
    )
    per_group = per_member.groupBy("group_id").agg(
        F.sum("responded").alias("active_respondents"), F.sum("positive").alias("active_participants")
    )
    return (
        groups.select("group_id")
        .join(per_group, "group_id", "left")
        .select("group_id", _zero("active_respondents"), _zero("active_participants"))
    )
