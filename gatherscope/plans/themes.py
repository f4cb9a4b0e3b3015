"""Topics that many groups combine."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherscope.plans.staging import Staged

LEAST_TOPICS = 3
LEAST_GROUPS = 3
LEAST_SHARE = 0.005


def frequent_topic_sets(s: Staged) -> DataFrame:
    """(topics, topic_count, group_count) of sets of three or more topics that enough groups have.

    A set is left out when one more topic can be added without losing a group.  Frequent sets are grown from
    conditional patterns by many tasks; each set then tells those with one topic less its count.
    """
    lowered = F.array_sort(F.array_distinct(F.filter(F.transform("topics", lambda t: F.lower(t)), lambda t: t.isNotNull())))
    baskets = s.groups.select(lowered.alias("items")).where(F.size("items") > 0)
    n = baskets.count()
    least = max(LEAST_GROUPS, -(-n * LEAST_SHARE // 1))
    # Half a group less, so that rounding the share doesn't ask for one group too many.
    grown = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(n, 1), 1.0)).fit(baskets).freqItemsets
    sets = grown.where(F.size("items") >= LEAST_TOPICS).select(F.array_sort("items").alias("topics"), F.col("freq").alias("group_count"))
    places = F.sequence(F.lit(1), F.size("topics"))
    without_one = F.transform(places, lambda at: F.concat(F.slice("topics", F.lit(1), at - 1), F.slice("topics", at + 1, F.size("topics"))))
    implied = sets.where(F.size("topics") > LEAST_TOPICS).select(F.explode(without_one).alias("topics"), "group_count").distinct()
    closed = sets.join(implied, ["topics", "group_count"], "left_anti")
    return closed.select("topics", F.size("topics").cast("long").alias("topic_count"), F.col("group_count").cast("long"))
