"""How long members stay active, with those who may still come back counted as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.functions import whole_days_between
from gatherscope.operators.engagement import event_answers
from gatherscope.plans.staging import Staged

# Without activity for this long before the end of the group's records, a member has lapsed.
LAPSE_HOURS = 180 * 24


def member_survival_curves(s: Staged) -> DataFrame:
    """(group_id, day, at_risk, lapsed, survival): the product-limit estimate of each group's members.

    A member's span runs from the first join to the last answer.  Members active until shortly before the
    group's last answer count as at risk for their span, but not as lapsed.  Members are counted per day of span before any
    running total, so even the largest group is a few thousand rows there.
    """
    answers = event_answers(s.events).where("response is not null and responded_at is not null and group_id is not null")
    latest = answers.groupBy("group_id", "user_id").agg(F.max("responded_at").alias("answered"))
    ends = latest.groupBy("group_id").agg(F.max("answered").alias("end"))
    joined = s.memberships.where("joined_at is not null and user_id is not null").groupBy("group_id", "user_id").agg(F.min("joined_at").alias("joined"))
    members = joined.join(latest, ["group_id", "user_id"], "left").join(ends, "group_id")
    last = F.greatest("joined", "answered")
    spans = members.select(
        "group_id",
        whole_days_between(F.col("joined"), last).cast("long").alias("day"),
        (F.unix_micros("end") - F.unix_micros(last) > LAPSE_HOURS * 3_600_000_000).alias("has_lapsed"),
    )
    per_day = spans.groupBy("group_id", "day").agg(F.count("*").alias("members"), F.count_if("has_lapsed").alias("lapsed"))
    by_day = Window.partitionBy("group_id").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum("members").over(later)).where("lapsed > 0")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("group_id", "day", "at_risk", "lapsed", F.product(1 - F.col("lapsed") / F.col("at_risk")).over(so_far).alias("survival"))
