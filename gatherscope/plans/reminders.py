"""What to tell users about next: upcoming events of their groups, and people they may know."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.operators.attendance import frequent_co_attendees as _co_attendees
from gatherscope.operators.overlap import membership_edges
from gatherscope.operators.running import row_number_within
from gatherscope.plans.staging import Staged

PER_MAIL = 5


def frequent_co_attendees(s: Staged) -> DataFrame:
    """The five others each user most often said yes to the same events with."""
    return _co_attendees(s.events)


def upcoming_event_digest(s: Staged, most: int = PER_MAIL) -> DataFrame:
    """The next ``most`` upcoming events of each user's groups that the user hasn't answered.

    A group's events are numbered by time.  A user who answered k of them finds the next ones
    among the first ``most + k``, so members are never joined with all events of their groups.
    """
    upcoming = s.events.where((F.col("status") == "upcoming") & F.col("group_id").isNotNull() & F.col("start_time").isNotNull())
    events = row_number_within(upcoming.select("group_id", "start_time", "name").distinct(), ["group_id"], ["start_time", "name"], "at")
    answers = upcoming.select("group_id", "start_time", "name", F.explode("rsvps").alias("r")).where("r.response is not null and r.user_id is not null")
    answers = answers.select(F.col("group_id").alias("g"), F.col("start_time").alias("t"), F.col("name").alias("n"), "r.user_id").distinct()
    same_event = (F.col("group_id") == F.col("g")) & (F.col("start_time") == F.col("t")) & F.col("name").eqNullSafe(F.col("n"))
    answered = events.join(answers, same_event).select("user_id", "group_id", "at")
    n_answered = answered.groupBy("user_id", "group_id").agg(F.count("*").alias("n_answered"))
    reach = F.sequence(F.lit(1).cast("long"), F.coalesce("n_answered", F.lit(0)) + most)
    ahead = membership_edges(s.users).join(n_answered, ["user_id", "group_id"], "left").select("user_id", "group_id", F.explode(reach).alias("at"))
    open_events = ahead.join(answered, ["user_id", "group_id", "at"], "left_anti").join(events, ["group_id", "at"])
    order = Window.partitionBy("user_id").orderBy("start_time", "group_id", F.col("name").asc_nulls_first())
    ranked = open_events.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("user_id", F.col("rank").cast("long"), "group_id", "name", "start_time")
