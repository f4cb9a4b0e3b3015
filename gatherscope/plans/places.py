"""Where things are: towns under one spelling, and venues near a group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.functions import unicode_trim
from gatherscope.operators.nearby import nearest_places
from gatherscope.plans.staging import Staged


def town_directory(s: Staged) -> DataFrame:
    """One row per town named as a city or hometown, with its commonest spelling and what it has.

    Names are the same town when they are equal without outer white space and in lower case.  Spellings are counted first, so
    a town that a third of all users live in is a few rows by the time its spellings meet.
    """
    named = {
        "group_count": s.groups.select(F.col("city").alias("name")),
        "venue_rows": s.venues.select(F.col("city").alias("name")),
        "resident_count": s.users.select(F.col("city").alias("name")),
        "hometown_count": s.users.select(F.col("hometown_cleaned").alias("name")),
    }
    names = reduce(DataFrame.unionByName, [df.groupBy("name").agg(F.count("*").alias("n")).withColumn("kind", F.lit(k)) for k, df in named.items()])
    spelled = names.select(unicode_trim(F.col("name")).alias("spelling"), "kind", "n").where("spelling != ''")
    kinds = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in named]
    per_spelling = spelled.groupBy(F.lower("spelling").alias("town"), "spelling").agg(F.sum("n").alias("n"), *kinds)
    towns = per_spelling.groupBy("town").agg(
        F.min(F.struct((-F.col("n")).alias("fewest"), "spelling"))["spelling"].alias("spelling"), *[F.sum(k).cast("long").alias(k) for k in named]
    )
    venues = s.venues.where("venue_id is not null").select(F.lower(unicode_trim(F.col("city"))).alias("town"), "venue_id").distinct()
    venue_counts = venues.groupBy("town").agg(F.count("*").alias("venue_count"))
    return towns.join(venue_counts, "town", "left").select(
        "town", "spelling", "group_count", F.coalesce("venue_count", F.lit(0)).cast("long").alias("venue_count"), "resident_count", "hometown_count"
    )


def nearest_venues(s: Staged) -> DataFrame:
    """For each group with a location, the five nearest venues and their distances in metres."""
    groups = s.groups.select(F.col("group_id").alias("point"), "lat", "lon")
    venues = s.venues.select(F.col("venue_id").alias("place"), "lat", "lon")
    return nearest_places(groups, venues).select(F.col("point").alias("group_id"), "rank", F.col("place").alias("venue_id"), "distance_m")
