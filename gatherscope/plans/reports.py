"""Reports over the staged tables: activity profiles, cohorts, rankings and recommendations.

Per-event answer counts are read from the event's own ``rsvps`` array, and
every report aggregates per event, group or user before joining, so joins
see one row per key instead of one per answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.functions import month_start, weekday_name, whole_hours_between
from gatherscope.operators.engagement import event_answers
from gatherscope.operators.event_features import POSITIVE_RESPONSES
from gatherscope.operators.overlap import MAX_BROADCAST_GROUPS, membership_edges, pairs_within, placed_links
from gatherscope.operators.recommending import best_by_overlap
from gatherscope.operators.running import running_totals
from gatherscope.plans.staging import Staged
from gatherscope.sources.tables import broadcast_if_small, stored

# Days after a first join within which a positive answer counts as retained.
RETENTION_DAYS = 90
# Days without a positive answer, before the group's latest event, after which a member counts as lapsed.
LAPSE_DAYS = 180


def _answers_where(pred) -> Column:
    """Number of the event's RSVP elements satisfying ``pred`` on the lower-cased response."""
    return F.coalesce(F.array_size(F.filter("rsvps", lambda r: pred(F.lower(r["response"])))), F.lit(0)).cast("long")


def _answered() -> Column:
    return _answers_where(lambda resp: resp.isNotNull())


def _positive() -> Column:
    return _answers_where(lambda resp: resp.isin(*POSITIVE_RESPONSES))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), how).drop("_rk")


def hometown_summary(s: Staged) -> DataFrame:
    return s.users.groupBy("hometown_cleaned").agg(F.count("*").cast("long").alias("user_count"))


def duplicate_raw_events(raw_events: DataFrame) -> DataFrame:
    """Raw event rows delivered more than once as identical rows (NULLs equal, arrays compared in order)."""
    copies = raw_events.groupBy(*raw_events.columns).agg(F.count("*").cast("long").alias("copies"))
    return copies.where(F.col("copies") > 1).select("group_id", "name", "created", "time", "copies")


def response_time_by_group(s: Staged) -> DataFrame:
    hours = (
        event_answers(s.events)
        .where(F.col("group_id").isNotNull())
        .select("group_id", whole_hours_between(F.col("created_at"), F.col("responded_at")).alias("h"))
        .where(F.col("h").isNotNull())
    )
    return hours.groupBy("group_id").agg(
        F.count("*").cast("long").alias("n_timed"),
        F.avg("h").alias("avg_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY h)").cast("long").alias("median_hours"),
        F.max("h").cast("long").alias("max_hours"),
    )


def weekday_hour_profile(s: Staged) -> DataFrame:
    per_event = s.events.where(F.col("start_time").isNotNull()).select(
        weekday_name(F.col("start_time")).alias("day_of_event"),
        F.hour("start_time").cast("long").alias("hour_of_event"),
        _answered().alias("answers"),
        _positive().alias("positives"),
    )
    return per_event.groupBy("day_of_event", "hour_of_event").agg(
        F.count("*").cast("long").alias("event_count"),
        F.sum("answers").cast("long").alias("answer_count"),
        F.sum("positives").cast("long").alias("positive_count"),
    )


def country_engagement(s: Staged) -> DataFrame:
    users = s.users.select(
        "user_id", "country", F.coalesce(F.array_size("memberships"), F.lit(0)).alias("n_rows"), "memberships"
    )
    per_country = users.groupBy("country").agg(
        F.count("*").cast("long").alias("user_count"), F.sum("n_rows").cast("long").alias("membership_rows")
    )
    group_ids = F.filter(F.transform("memberships", lambda m: m["group_id"]), lambda g: g.isNotNull())
    joined = (
        users.select("country", F.explode(F.array_distinct(group_ids)).alias("group_id"))
        .distinct()
        .groupBy("country")
        .agg(F.count("*").cast("long").alias("groups_joined"))
    )
    answers_per_user = (
        event_answers(s.events)
        .where(F.col("response").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("n_answers"))
    )
    answers = (
        users.select("user_id", "country")
        .join(answers_per_user, "user_id", "inner")
        .groupBy("country")
        .agg(F.sum("n_answers").cast("long").alias("answer_count"))
    )
    out = _null_safe_join(_null_safe_join(per_country, joined, "country"), answers, "country")
    return out.select("country", "user_count", "membership_rows", _zero("groups_joined"), _zero("answer_count"))


def group_retention_cohorts(s: Staged, days: int = RETENTION_DAYS) -> DataFrame:
    first = (
        s.memberships.where(F.col("group_id").isNotNull() & F.col("joined_at").isNotNull())
        .groupBy("group_id", "user_id")
        .agg(F.min("joined_at").alias("first_join"))
    )
    positive = (
        event_answers(s.events)
        .where(F.col("response").isin(*POSITIVE_RESPONSES) & F.col("start_time").isNotNull())
        .select("group_id", "user_id", "start_time")
    )
    window_end = F.col("first_join") + F.make_interval(hours=F.lit(days * 24))
    engaged = (
        first.join(positive, ["group_id", "user_id"], "inner")
        .where((F.col("start_time") > F.col("first_join")) & (F.col("start_time") <= window_end))
        .select("group_id", "user_id")
        .distinct()
        .withColumn("engaged", F.lit(1))
    )
    flagged = first.join(engaged, ["group_id", "user_id"], "left")
    cohorts = flagged.groupBy("group_id", month_start(F.col("first_join")).alias("cohort_month")).agg(
        F.count("*").cast("long").alias("cohort_size"),
        F.count("engaged").cast("long").alias("engaged"),
    )
    return cohorts.select(
        "group_id",
        "cohort_month",
        "cohort_size",
        "engaged",
        (F.col("engaged") / F.col("cohort_size")).alias("engaged_share"),
    )


def _group_topic_sets(groups: DataFrame) -> DataFrame:
    """(group_id, topics): a group's distinct non-NULL lower-cased topics, sorted."""
    topics = F.array_sort(F.array_distinct(F.filter(F.transform("topics", F.lower), lambda t: t.isNotNull())))
    return groups.select("group_id", topics.alias("topics")).where(F.array_size("topics") > 0)


def topic_cooccurrence(s: Staged) -> DataFrame:
    pairs = pairs_within(_group_topic_sets(s.groups), "topics", "topic_a", "topic_b")
    return pairs.groupBy("topic_a", "topic_b").agg(F.count("*").cast("long").alias("group_count"))


def late_answer_share(s: Staged) -> DataFrame:
    dated = s.events.where(F.col("group_id").isNotNull() & F.col("start_time").isNotNull())

    def timed_where(pred) -> Column:
        return F.coalesce(
            F.array_size(
                F.filter(
                    "rsvps",
                    lambda r: r["when"].isNotNull() & F.coalesce(pred(F.timestamp_millis(r["when"])), F.lit(False)),
                )
            ),
            F.lit(0),
        )

    per_event = dated.select(
        "group_id",
        timed_where(lambda t: F.lit(True)).alias("timed"),
        timed_where(lambda t: t > F.col("start_time")).alias("late"),
        timed_where(lambda t: t < F.col("created_at")).alias("early"),
    )
    per_group = per_event.groupBy("group_id").agg(
        F.sum("timed").cast("long").alias("timed_answers"),
        F.sum("late").cast("long").alias("late_answers"),
        F.sum("early").cast("long").alias("early_answers"),
    )
    return per_group.where(F.col("timed_answers") > 0).select(
        "*", (F.col("late_answers") / F.col("timed_answers")).alias("late_share")
    )


def user_topic_affinity(s: Staged) -> DataFrame:
    group_topics = _group_topic_sets(s.groups).select("group_id", F.explode("topics").alias("topics"))
    user_topics = membership_edges(s.users).join(group_topics, "group_id", "inner")
    positives = (
        event_answers(s.events)
        .where(F.col("response").isin(*POSITIVE_RESPONSES) & F.col("group_id").isNotNull())
        .groupBy("user_id", "group_id")
        .agg(F.count("*").alias("n_positive"))
    )
    scored = user_topics.join(positives, ["user_id", "group_id"], "left")
    return scored.groupBy("user_id", "topics").agg(
        F.count("*").cast("long").alias("group_count"),
        F.coalesce(F.sum("n_positive"), F.lit(0)).cast("long").alias("positive_answers"),
    )


def monthly_membership_growth(s: Staged) -> DataFrame:
    monthly = (
        s.memberships.where(F.col("group_id").isNotNull() & F.col("joined_at").isNotNull())
        .groupBy("group_id", month_start(F.col("joined_at")).alias("month"))
        .agg(F.count("*").cast("long").alias("new_members"))
    )
    # One row per group and month: a window per group holds at most a few hundred rows.
    running = Window.partitionBy("group_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("new_members").over(running).cast("long").alias("total_members")
    return monthly.select("group_id", "month", "new_members", total)


def event_fill_rate(s: Staged) -> DataFrame:
    limited = s.events.where(F.col("rsvp_limit") > 0).select(
        "event_id", "group_id", "start_time", "rsvp_limit", _answers_where(lambda r: r == "yes").alias("yes_count")
    )
    return limited.select(
        "*",
        (F.col("yes_count") / F.col("rsvp_limit")).alias("fill_ratio"),
        (F.col("yes_count") > F.col("rsvp_limit")).alias("over_limit"),
    )


def venue_usage(s: Staged) -> DataFrame:
    venues = s.venues.where(F.col("venue_id").isNotNull()).select("venue_id").distinct()
    per_venue = (
        s.events.where(F.col("venue_id").isNotNull())
        .select("venue_id", "group_id", "start_time", _answered().alias("answers"))
        .groupBy("venue_id")
        .agg(
            F.count("*").cast("long").alias("event_count"),
            F.count_distinct("group_id").cast("long").alias("group_count"),
            F.sum("answers").cast("long").alias("answer_count"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    return venues.join(per_venue, "venue_id", "left").select(
        "venue_id", _zero("event_count"), _zero("group_count"), _zero("answer_count"), "first_start", "last_start"
    )


def venue_capacity_pressure(s: Staged) -> DataFrame:
    """Per venue with an RSVP limit above 0: its largest limit, its events, and those with more yes answers than that.

    Events are first counted per venue and number of yes answers, so a busy venue is a few rows.
    """
    counts = (
        s.events.where(F.col("venue_id").isNotNull())
        .select("venue_id", "rsvp_limit", _answers_where(lambda resp: resp == "yes").alias("yes"))
        .groupBy("venue_id", "yes")
        .agg(F.count("*").alias("n"), F.max("rsvp_limit").alias("limit"))
    )
    compared = counts.withColumn("largest_limit", F.max("limit").over(Window.partitionBy("venue_id")))
    over = F.when(F.col("yes") > F.col("largest_limit"), F.col("n")).otherwise(0)
    per_venue = (
        compared.where(F.col("largest_limit") > 0)
        .groupBy("venue_id")
        .agg(
            F.max("largest_limit").cast("long").alias("largest_limit"),
            F.sum("n").cast("long").alias("event_count"),
            F.sum(over).cast("long").alias("events_over"),
        )
    )
    return per_venue.join(s.venues.select("venue_id"), "venue_id", "left_semi")


def venue_double_bookings(s: Staged) -> DataFrame:
    """Events whose venue is taken by other groups' events at an overlapping time, with their number.

    No event is paired with another.  On a venue's timeline of starts and ends, an
    event overlaps all that started before its end, but for those that ended by
    its start.  The same count within its own group is taken off.
    """
    booking = ["venue_id", "group_id", "name", "start_time", "end_time"]
    end = F.timestamp_millis(F.unix_millis("start_time") + F.col("duration_seconds"))
    booked = (
        s.events.where(~F.col("status").eqNullSafe("cancelled") & (F.col("duration_seconds") > 0))
        .where(F.col("venue_id").isNotNull() & F.col("group_id").isNotNull() & F.col("start_time").isNotNull())
        .select("venue_id", "group_id", "name", "start_time", end.alias("end_time"))
        .distinct()
    )
    moments = F.array(
        F.struct(F.col("end_time").alias("t"), F.lit(0).alias("starts")),
        F.struct(F.col("start_time").alias("t"), F.lit(1).alias("starts")),
    )
    timeline = booked.select(*booking, F.inline(moments))
    order = ["t", "starts", "group_id", "name", "start_time", "end_time"]
    ends = 1 - F.col("starts")
    at_venue = running_totals(timeline, ["venue_id"], order, {"started": "starts", "ended": ends})
    both = running_totals(at_venue, ["venue_id", "group_id"], order, {"own_started": "starts", "own_ended": ends})
    others = F.when(F.col("starts") == 0, F.col("started") - F.col("own_started")).otherwise(
        F.col("own_ended") - F.col("ended")
    )
    return both.groupBy(*booking).agg(F.sum(others).cast("long").alias("conflicts")).where("conflicts > 0")


def daily_active_users(s: Staged) -> DataFrame:
    """Per day with answers: users who answered on it, and in the 7 and 30 days ending with it.

    A user counts from an active day until the next one, or until the period has
    passed.  Adding up these comings and goings needs no copy of a user per day.
    """
    answered = F.col("user_id").isNotNull() & F.col("responded_at").isNotNull() & F.col("response").isNotNull()
    days = s.responses.where(answered).select("user_id", F.to_date("responded_at").alias("day")).distinct()
    active = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))

    def change(day: Column, daily: int, weekly: int, monthly: int) -> Column:
        return F.struct(
            day.alias("day"), F.lit(daily).alias("daily"), F.lit(weekly).alias("weekly"), F.lit(monthly).alias("monthly")
        )

    changes = F.array(
        change(F.col("day"), 1, 1, 1),
        change(F.least(F.date_add("day", 7), "next_day"), 0, -1, 0),
        change(F.least(F.date_add("day", 30), "next_day"), 0, 0, -1),
    )
    per_day = active.select(F.inline(changes)).groupBy("day").agg(
        *[F.sum(period).cast("long").alias(period) for period in ("daily", "weekly", "monthly")]
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "day",
        F.col("daily").alias("daily_users"),
        F.sum("weekly").over(so_far).alias("weekly_users"),
        F.sum("monthly").over(so_far).alias("monthly_users"),
    ).where("daily_users > 0")


def city_activity(s: Staged) -> DataFrame:
    cities = s.groups.where(F.col("city").isNotNull()).select("group_id", "city")
    per_group = (
        s.events.where(F.col("group_id").isNotNull())
        .select("group_id", _answered().alias("answers"))
        .groupBy("group_id")
        .agg(F.count("*").alias("n_events"), F.sum("answers").alias("n_answers"))
    )
    activity = (
        cities.join(per_group, "group_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").cast("long").alias("group_count"),
            F.coalesce(F.sum("n_events"), F.lit(0)).cast("long").alias("event_count"),
            F.coalesce(F.sum("n_answers"), F.lit(0)).cast("long").alias("answer_count"),
        )
    )
    members = (
        membership_edges(s.users)
        .join(cities, "group_id", "inner")
        .select("city", "user_id")
        .distinct()
        .groupBy("city")
        .agg(F.count("*").cast("long").alias("member_count"))
    )
    return activity.join(members, "city", "left").select(
        "city", "group_count", "event_count", _zero("member_count"), "answer_count"
    )


def _top(df: DataFrame, partition: str, order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within ``partition``; Spark limits each task's rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(partition).orderBy(*order))
    return df.withColumn("rank", rank.cast("long")).where(F.col("rank") <= k)


def top_groups_per_topic(s: Staged, member_counts: DataFrame, k: int = 10) -> DataFrame:
    topic_groups = _group_topic_sets(s.groups).select("group_id", F.explode("topics").alias("topics"))
    ranked = _top(
        topic_groups.join(member_counts, "group_id", "inner"),
        "topics",
        [F.col("member_count").desc(), F.col("group_id").asc()],
        k,
    )
    return ranked.select("topics", "group_id", "rank", "member_count")


def group_recommendations_by_overlap(s: Staged, k: int = 5) -> DataFrame:
    """Known groups a user has not joined, scored by summed overlap with the user's known groups."""
    links, places = placed_links(s.users)
    known = stored(places.join(s.groups.select("group_id").distinct(), "group_id", "left_semi"), "known-groups")
    looked_up = broadcast_if_small(known.select("place"), MAX_BROADCAST_GROUPS)
    links = links.join(looked_up, "place", "left_semi").join(looked_up.toDF("other"), "other", "left_semi")
    joined = membership_edges(s.users).join(known, "group_id").select("user_id", "place")
    best = best_by_overlap(joined, links, k)
    return best.join(known.toDF("group_id", "other"), "other").select("user_id", "rank", "group_id", "score")


def group_churn_signals(s: Staged, days: int = LAPSE_DAYS) -> DataFrame:
    """Per known group: members, members who ever answered yes or waitlist, and those of them lapsed.

    A member is lapsed when the latest event they answered positively started
    more than ``days`` days before the group's latest event start.  Upcoming events
    do not count as the group's latest, so that one planned far ahead makes nobody
    lapsed.  Answers to undated events make a member engaged, but never lapsed.
    """
    known = s.groups.select("group_id").where(F.col("group_id").isNotNull())
    members = membership_edges(s.users).join(known, "group_id", "left_semi")
    held = F.col("group_id").isNotNull() & ~F.col("status").eqNullSafe("upcoming")
    latest_event = s.events.where(held).groupBy("group_id").agg(
        F.max("start_time").alias("last_event_start")
    )
    last_positive = (
        event_answers(s.events)
        .where(F.col("response").isin(*POSITIVE_RESPONSES))
        .groupBy("group_id", "user_id")
        .agg(F.count("*").alias("positive"), F.max("start_time").alias("last_positive"))
    )
    per_member = members.join(last_positive, ["group_id", "user_id"], "left").join(latest_event, "group_id", "left")
    cutoff = F.col("last_event_start") - F.make_interval(days=F.lit(days))
    per_group = per_member.groupBy("group_id").agg(
        F.count("*").cast("long").alias("members"),
        F.count("positive").cast("long").alias("engaged_members"),
        F.count_if(F.col("last_positive") < cutoff).cast("long").alias("lapsed_members"),
    )
    out = known.join(per_group, "group_id", "left").join(latest_event, "group_id", "left")
    return out.select(
        "group_id",
        _zero("members"),
        _zero("engaged_members"),
        _zero("lapsed_members"),
        "last_event_start",
        F.try_divide(F.col("lapsed_members").cast("double"), F.col("engaged_members").cast("double")).alias(
            "lapsed_share"
        ),
    )
