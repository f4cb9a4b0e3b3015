"""Laws that tie the marts together, and plan shapes that must hold at any scale."""

import re

from pyspark.sql import functions as F

from gatherscope.llm.lines import drop_recurring_lines
from gatherscope.operators.overlap import pairs_within
from gatherscope.plans import marts
from gatherscope.plans.history import answer_history_features
from gatherscope.plans.staging import load_staged
from gatherscope.sources.raw import load_raw_sources
from gatherscope.streaming.jobs import answer_bursts

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_user_counts_are_sums_of_member_rows(spark, sf_medium):
    s = load_staged(spark, sf_medium)
    engagement = marts.build_engagement(s)
    summed = engagement.groupBy("user_id").agg(
        F.sum("response_count").alias("r"), F.sum("positive_response_count").alias("p"), F.sum("event_count").alias("e")
    )
    users = marts.build_mart_user_activity(engagement)
    joined = users.join(summed, users["user_id"].eqNullSafe(summed["user_id"]))
    bad = joined.where(
        (F.col("response_count") != F.col("r")) | (F.col("positive_response_count") != F.col("p")) | (F.col("event_count") != F.col("e"))
    )
    assert bad.count() == 0 and joined.count() == users.count()


def test_member_counts_agree_and_overlap_is_symmetric(spark, sf_medium):
    s = load_staged(spark, sf_medium)
    groups = marts.build_mart_groups(s, marts.build_mart_events(s)).select("group_id", "member_count")
    activity = marts.build_mart_group_activity(marts.build_engagement(s)).select("group_id", "members_count")
    assert groups.join(activity, "group_id").where(F.col("member_count") != F.col("members_count")).count() == 0
    pairs = marts.build_mart_group_similarity(s).select("group_id", "other_group", "shared_users")
    known = pairs.join(s.groups.select(F.col("group_id").alias("other_group")), "other_group", "left_semi")
    mirrored = known.select(F.col("other_group").alias("group_id"), F.col("group_id").alias("other_group"), "shared_users")
    assert known.exceptAll(mirrored).count() == 0


def test_early_engagement_laws(spark, sf_medium):
    s = load_staged(spark, sf_medium)
    groups = marts.build_mart_groups(s, marts.build_mart_events(s))
    bad = groups.where(
        (F.col("active_participants") < 0)
        | (F.col("active_participants") > F.col("active_respondents"))
        | (F.col("active_respondents") > F.col("member_count"))
    )
    assert bad.count() == 0


def test_mart_plans_stay_on_the_jvm_without_products(spark, sf_small):
    s = load_staged(spark, sf_small)
    engagement = marts.build_engagement(s)
    events = marts.build_mart_events(s)
    plans = [
        events,
        marts.build_mart_groups(s, events),
        marts.build_mart_groups_user_activity(engagement),
        marts.build_mart_user_activity(engagement),
        marts.build_mart_group_activity(engagement),
        marts.build_mart_group_similarity(s),
        marts.build_mart_topics(s),
        marts.build_member_history(s.memberships),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert not any(op in text for op in FORBIDDEN), text[:2000]


def _shuffles(spark, build):
    """The shuffles in the plan of what ``build`` returns, when no table is small enough to be broadcast by itself."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        execution = build()._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        nodes = execution.explainString(mode).split("\n\n")
    finally:
        spark.conf.set(setting, before)
    return [node for node in nodes if re.search(r"^\(\d+\) Exchange", node, re.M)]


def test_answer_history_shuffles_answers_twice(spark, sf_small):
    shuffles = _shuffles(spark, lambda: answer_history_features(load_staged(spark, sf_small)))
    assert len([node for node in shuffles if re.search(r"\bresponded_at#", node)]) == 2


def test_bursts_are_found_with_one_shuffle(spark, sf_small):
    assert len(_shuffles(spark, lambda: answer_bursts(load_raw_sources(spark, sf_small).events))) == 1


def test_measures_of_events_are_taken_without_shuffling_texts(spark, sf_small):
    shuffles = _shuffles(spark, lambda: marts.build_mart_events(load_staged(spark, sf_small)).select(*marts.EVENT_MEASURES))
    assert shuffles and not [node for node in shuffles if re.search(r"\bdescription#", node)]


def test_lines_are_dropped_with_texts_shuffled_once(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert not [node for node in _shuffles(spark, lambda: drop_recurring_lines(documents)) if "all_lines" in node]


def test_event_mart_never_shuffles_answers(spark, sf_small):
    shuffles = _shuffles(spark, lambda: marts.build_mart_events(load_staged(spark, sf_small)))
    assert len(shuffles) > 3 and not [node for node in shuffles if re.search(r"\brsvps#", node)]
    assert sum(bool(re.search(r"\bdescription#", node)) for node in shuffles) <= 1


def test_pairs_of_long_arrays_are_made_in_blocks(spark):
    arrays = [list(range(2_000)), [3, 1, 2], [5], []]
    rows = spark.createDataFrame([(a,) for a in arrays], "items array<long>")
    pairs = pairs_within(rows, "items", "a", "b", block=300)
    assert pairs.count() == 2_000 * 1_999 // 2 + 3
    assert pairs.distinct().count() == 2_000 * 1_999 // 2 and pairs.where("a >= b").count() == 0
    per_task = pairs.groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] < 2_000 * 1_999 // 4
