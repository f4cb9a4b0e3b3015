"""Topics that a group's events mention but that the group doesn't list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherscope.plans.staging import Staged

SUGGESTIONS = 5
#: Anything but letters and digits of any script.
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def topics_in_events(events: DataFrame, topics: DataFrame) -> DataFrame:
    """(event_id, topics): the topics that stand in an event's name or description, with no letter or digit directly around them.

    Each word of such a topic is a whole word of the text.  So events meet topics under the topic's longest word, and only
    topics that are more than that word are looked for in the text itself.
    """
    longest = F.max_by("word", F.struct(F.length("word"), F.col("word")))
    words = topics.select("topics", F.explode(F.split("topics", BETWEEN_WORDS)).alias("word")).where("word != ''")
    anchors = words.groupBy("topics").agg(longest.alias("word"))
    texts = events.select("event_id", F.lower("name").alias("name"), F.lower("description").alias("description"))
    spoken = F.array_distinct(F.split(F.concat_ws(" ", "name", "description"), BETWEEN_WORDS))
    met = texts.select("event_id", F.explode(spoken).alias("word")).join(anchors, "word")
    single = met.where("topics = word").select("event_id", "topics")
    # A backslash before every character that is no letter, digit or white space makes it stand for itself.
    literal = F.regexp_replace("topics", r"([^\p{L}\p{Nd}\s])", r"\\$1")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), literal, F.lit(r"(?![\p{L}\p{Nd}])"))
    longer = met.where("topics != word").select("event_id", "topics", pattern.alias("pattern")).join(texts, "event_id")
    return single.unionByName(longer.where("name rlike pattern or description rlike pattern").select("event_id", "topics"))


def group_topic_suggestions(s: Staged, most: int = SUGGESTIONS) -> DataFrame:
    """The ``most`` topics of other groups that most events of a group mention, without those it has itself."""
    own = s.topics.where("topics is not null").distinct()
    events = s.events.join(s.groups.select("group_id"), "group_id", "left_semi")
    found = topics_in_events(events, own.select("topics").distinct()).join(events.select("event_id", "group_id"), "event_id")
    counted = found.groupBy("group_id", "topics").agg(F.count("*").alias("event_count")).join(own, ["group_id", "topics"], "left_anti")
    order = Window.partitionBy("group_id").orderBy(F.desc("event_count"), "topics")
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("group_id", F.col("rank").cast("long"), "topics", "event_count")
