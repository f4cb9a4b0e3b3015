"""Marts are read in their order, however their rows are stored."""

import random
from datetime import datetime, timedelta

from gatherscope import queries
from gatherscope.plans import marts
from tests.raw_builder import group, user, write_raw


def test_member_history_is_read_by_group_and_time(spark):
    start = datetime(2020, 1, 1)
    rows = [(g, u, start + timedelta(days=u // 2), u + 1) for g in (None, "a", "b") for u in range(20)]
    rows.insert(20, ("a", 99, None, 0))
    dealt = random.Random(1).sample(rows, len(rows))
    stored = spark.createDataFrame(dealt, "group_id string, user_id long, joined_at timestamp, member_count long").repartition(5)
    assert [tuple(row) for row in marts.order_member_history(stored).collect()] == rows


def test_similar_groups_are_read_by_shared_users(spark):
    rows = [(g, 30 - n // 2, f"o{n:02}") for g in ("a", "b", "c") for n in range(20)]
    dealt = random.Random(2).sample(rows, len(rows))
    stored = spark.createDataFrame(dealt, "group_id string, shared_users long, other_group string").repartition(5)
    assert [tuple(row) for row in marts.order_group_similarity(stored).collect()] == rows


def test_similar_groups_are_sorted_without_their_texts(spark):
    source = write_raw(spark, groups=[group("a"), group("b")], users=[user(1, ["a", "b"])])
    plan = queries.mart_group_similarity(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and plan.index("BroadcastHashJoin") < plan.index("rangepartitioning")
