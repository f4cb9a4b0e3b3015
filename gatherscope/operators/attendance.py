"""Who meets whom at events: for each user, the others met most often, without building all pairs.

Two people who share many events also share a small one.  Each user's events
are put in order, small ones first; someone who shares more than t of a user's n events is then met at one of
the first n - t.  A lower bound t for everyone's fifth-best acquaintance comes from the few attendees with the smallest ids at each
event, which are also those who win ties.  So an event that everybody attended is rarely searched at all.

That is for users who attended a crowded event.  All others get the lists of attendees of their few small events and simply count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.session import shuffle_partitions
from gatherscope.sources.tables import broadcast_if_small, stored

# Attendees of one event that one task pairs with those who search it.
BLOCK = 500
# Attendees from which an event is crowded.
CROWD = 1_000
# Meetings of two people that one task counts.
MEETINGS_AT_ONCE = 3_000_000
# Users looked up in memory.
MAX_BROADCAST_USERS = 1_000_000


def event_attendees(events: DataFrame) -> DataFrame:
    """(event_id, people): the distinct users who said yes to each event, in ascending order, where there are several."""
    said_yes = F.filter("rsvps", lambda r: (F.lower(r["response"]) == "yes") & r["user_id"].isNotNull())
    people = F.array_sort(F.array_distinct(F.transform(said_yes, lambda r: r["user_id"])))
    return events.select("event_id", people.alias("people")).where(F.size("people") > 1)


def _search_bounds(attendees: DataFrame, most: int) -> DataFrame:
    """(user_id, events, least, last): what any of a user's ``most`` best acquaintances must reach.

    They share more than ``least`` events with the user, or exactly that many and have an id up to ``last``.  ``events`` are
    the user's, by size.
    """
    here = F.struct(F.size("people").alias("size"), "event_id").alias("event")
    each = attendees.select(F.explode("people").alias("user_id"), here, F.slice("people", 1, most + 1).alias("first_ids"))
    events = each.groupBy("user_id").agg(F.array_sort(F.collect_list("event")).alias("events"))
    seen = each.select("user_id", F.explode("first_ids").alias("other")).where("user_id != other")
    shared = seen.groupBy("user_id", "other").agg(F.count("*").alias("shared"))
    order = Window.partitionBy("user_id").orderBy(F.col("shared").desc(), "other")
    worst = shared.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).where(F.col("place") == most)
    return events.join(worst.select("user_id", F.col("shared").alias("least"), F.col("other").alias("last")), "user_id", "left").select(
        "user_id", "events", F.coalesce("least", F.lit(0)).alias("least"), "last"
    )


def _candidates(attendees: DataFrame, bounds: DataFrame) -> DataFrame:
    """(user_id, other) that can be among the user's best, each once."""
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("event.size") - 1) / BLOCK).cast("int"))).alias("block")
    searched = bounds.select("user_id", "least", "last", F.size("events").alias("n"), F.posexplode("events").alias("at", "event"))
    # The event after those to search in full only matters for ties, that is for small ids.
    searched = searched.where(F.col("at") <= F.col("n") - F.col("least")).select(
        "user_id", F.when(F.col("at") == F.col("n") - F.col("least"), F.col("last")).alias("last"), "event.event_id", block
    )
    starts = F.explode(F.sequence(F.lit(0), F.floor((F.size("people") - 1) / BLOCK).cast("int"))).alias("block")
    blocks = attendees.select("event_id", "people", starts).select("event_id", "block", F.slice("people", F.col("block") * BLOCK + 1, BLOCK).alias("some"))
    reached = searched.join(blocks, ["event_id", "block"]).where(F.col("last").isNull() | (F.col("some")[0] <= F.col("last")))
    met = reached.select("user_id", "last", F.explode("some").alias("other"))
    return met.where((F.col("user_id") != F.col("other")) & (F.col("last").isNull() | (F.col("other") <= F.col("last")))).select("user_id", "other").distinct()


def _counted_in_full(attendees: DataFrame, crowded: DataFrame) -> DataFrame:
    """(user_id, other_user, shared_events) of everyone met by users who aren't ``crowded``; each is counted by one task."""
    small = attendees.where(F.size("people") <= CROWD)
    n_meetings = small.agg(F.coalesce(F.sum(F.size("people").cast("long") * F.size("people")), F.lit(0))).first()[0]
    tasks = max(shuffle_partitions(attendees.sparkSession), n_meetings // MEETINGS_AT_ONCE + 1)
    each = small.select(F.explode("people").alias("user_id"), "people").join(crowded, "user_id", "left_anti")
    met = each.repartition(tasks, "user_id").select("user_id", F.explode("people").alias("other_user")).where("user_id != other_user")
    return met.groupBy("user_id", "other_user").agg(F.count("*").alias("shared_events"))


def frequent_co_attendees(events: DataFrame, most: int = 5) -> DataFrame:
    """(user_id, rank, other_user, shared_events): the users who said yes to most of the same events; ties go to smaller ids."""
    attendees = stored(event_attendees(events), "attendees")
    crowded = stored(attendees.where(F.size("people") > CROWD).select(F.explode("people").alias("user_id")).distinct(), "crowded")
    crowded = broadcast_if_small(crowded, MAX_BROADCAST_USERS)
    counted = _counted_in_full(attendees, crowded)
    if not crowded.isEmpty():
        counted = counted.unionByName(_counted_by_search(attendees, crowded, most))
    order = Window.partitionBy("user_id").orderBy(F.col("shared_events").desc(), "other_user")
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("user_id", F.col("rank").cast("long"), "other_user", "shared_events")


def _counted_by_search(attendees: DataFrame, crowded: DataFrame, most: int) -> DataFrame:
    """(user_id, other_user, shared_events) of those that can be among the best of the ``crowded`` users."""
    bounds = _search_bounds(attendees, most)
    own = bounds.select("user_id", F.transform("events", lambda event: event["event_id"]).alias("own"))
    others = own.select(F.col("user_id").alias("other"), F.col("own").alias("theirs"))
    searched = _candidates(attendees, bounds.join(crowded, "user_id", "left_semi"))
    return searched.join(own, "user_id").join(others, "other").select(
        "user_id", F.col("other").alias("other_user"), F.size(F.array_intersect("own", "theirs")).cast("long").alias("shared_events")
    )
