"""Who comes to each event, and who waits for a seat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.operators.running import row_number_within
from gatherscope.plans.staging import Staged


def event_attendee_list(s: Staged) -> DataFrame:
    """Each event's list for the door: users whose latest answer is 'yes', then those on the waiting list.

    Both are in the order of their answers, and the first ``rsvp_limit`` of them have a seat.  Of a user's
    answers at one instant, the last by response and then by guests counts.  NULL times come first.
    """
    answers = s.responses.where("user_id is not null and response is not null")
    latest = answers.groupBy("event_id", "user_id").agg(F.max(F.struct("responded_at", "response", "guests")).alias("valid"))
    coming = latest.select("event_id", "user_id", "valid.*").where(F.col("response").isin("yes", "waitlist"))
    placed = row_number_within(
        coming.withColumn("waits", F.col("response") == "waitlist"), ["event_id"], ["waits", "responded_at", "user_id"], "place"
    )
    events = s.events.select("event_id", "group_id", "name", "start_time", "rsvp_limit")
    return placed.join(events, "event_id").select(
        "event_id",
        "group_id",
        "name",
        "start_time",
        "user_id",
        F.col("place").cast("long"),
        (F.col("rsvp_limit").isNull() | (F.col("place") <= F.col("rsvp_limit"))).alias("has_seat"),
        "response",
        "responded_at",
        "guests",
    )
