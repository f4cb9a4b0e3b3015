"""What was known at the time of each answer, as features for models that must not see the future."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.functions import whole_days_between
from gatherscope.operators.engagement import event_answers
from gatherscope.operators.event_features import POSITIVE_RESPONSES
from gatherscope.operators.running import running_totals
from gatherscope.plans.staging import Staged
from gatherscope.sources.tables import stored

ANSWER, START, JOIN = range(3)


def answer_history_features(s: Staged) -> DataFrame:
    """Per answer: earlier answers of its user, earlier events and members of its group, and days since the user joined it.

    Answers travel twice: to the events and members of their group, in order of time, and then to all that their user did.
    """
    answers = event_answers(s.events).where("user_id is not null and responded_at is not null and response is not null").select(
        "event_id", "group_id", "user_id", "responded_at", F.col("response").isin(*POSITIVE_RESPONSES).alias("positive"), F.lit(ANSWER).alias("kind")
    )
    joins = s.memberships.where("group_id is not null and user_id is not null and joined_at is not null")
    joins = stored(joins.groupBy("group_id", "user_id").agg(F.min("joined_at").alias("first_join")), "first-joins")

    starts = s.events.where("group_id is not null and start_time is not null")
    moments = [
        answers,
        starts.select("group_id", F.col("start_time").alias("responded_at"), F.lit(START).alias("kind")),
        joins.select("group_id", F.col("first_join").alias("responded_at"), F.lit(JOIN).alias("kind")),
    ]
    timeline = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), moments)
    # At equal times answers come first, so that they only see what was strictly earlier.
    order = ["responded_at", "kind", "event_id", "user_id"]
    counts = {"group_events": (F.col("kind") == START).cast("int"), "group_members": (F.col("kind") == JOIN).cast("int")}
    of_group = running_totals(timeline, ["group_id"], order, counts).where(F.col("kind") == ANSWER)

    rows = of_group.drop("kind").unionByName(joins, allowMissingColumns=True).repartition("user_id")
    before = Window.partitionBy("user_id").orderBy(F.unix_micros("responded_at")).rangeBetween(Window.unboundedPreceding, -1)
    known = rows.select(
        *of_group.drop("kind").columns,
        F.count("responded_at").over(before).alias("prior_answers"),
        F.count_if("positive").over(before).alias("prior_positive"),
        F.min("first_join").over(Window.partitionBy("user_id", "group_id")).alias("first_join"),
    ).where("responded_at is not null")
    was_member = F.col("first_join") < F.col("responded_at")
    return known.select(
        "event_id",
        "group_id",
        "user_id",
        "responded_at",
        "positive",
        "prior_answers",
        "prior_positive",
        "group_events",
        "group_members",
        F.when(was_member, whole_days_between(F.col("first_join"), F.col("responded_at"))).cast("long").alias("member_days"),
    )
