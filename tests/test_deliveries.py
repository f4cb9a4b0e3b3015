"""Marts that deliveries were added to equal marts built from all events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatherscope import queries
from gatherscope.operators import timeline
from gatherscope.plans import deliveries
from gatherscope.plans.staging import load_staged
from gatherscope.sources.tables import included_deliveries, materialize_table, remove_superseded
from tests.compare import canonical

ALL_AT_ONCE = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)


def contents(spark):
    return {name: sorted(map(repr, (canonical(tuple(row)) for row in spark.table(name).collect()))) for name in deliveries.EVENT_MARTS}


@pytest.fixture(params=["sf0.001", "odd"])
def source_dir(request, sf_small, odd_dir):
    return sf_small if request.param == "sf0.001" else odd_dir


def test_delivery_gives_the_marts_of_all_events(spark, source_dir):
    assert queries.apply_events_delivery(spark, source_dir, ALL_AT_ONCE).isEmpty()
    expected = contents(spark)
    report = queries.apply_events_delivery(spark, source_dir).collect()
    assert contents(spark) == expected
    assert report and all(0 < row.new_events <= row.event_count for row in report)
    assert included_deliveries(spark, "mart_events") == ["earlier", "since-2024-10-01"]


def test_marts_share_what_they_need_of_memberships(spark, sf_small, monkeypatch):
    made = []
    monkeypatch.setattr(timeline, "stored", lambda df, purpose, store=timeline.stored: made.append(purpose) or store(df, purpose))
    queries.apply_events_delivery(spark, sf_small)
    # Events are counted for the earlier marts, and once each for the groups that got events and for what their members gain.
    assert sorted(made) == ["first-joins", "memberships", "memberships", "memberships"]


def test_late_events_renumber_earlier_ones(spark, sf_small):
    s = load_staged(spark, sf_small)
    queries.apply_events_delivery(spark, sf_small, ALL_AT_ONCE)
    expected = contents(spark)
    late = F.col("event_id") % 5 == 0
    deliveries.store_event_marts(deliveries.with_events(s, s.events.where(~late)), "first")
    deliveries.apply_delivery(spark, s, s.events.where(late), "late")
    assert contents(spark) == expected


def test_a_stopped_run_can_be_repeated(spark, sf_small, monkeypatch):
    s = load_staged(spark, sf_small)
    queries.apply_events_delivery(spark, sf_small, ALL_AT_ONCE)
    expected = contents(spark)
    new = F.col("created_at") >= "2024-10-01"
    delivered = s.events.where(new)
    deliveries.store_event_marts(deliveries.with_events(s, s.events.where(~F.coalesce(new, F.lit(False)))), "first")
    for name in deliveries.EVENT_MARTS[1:]:
        with monkeypatch.context() as stopping:
            stopping.setattr(deliveries.Delivery, name, lambda self: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                deliveries.apply_delivery(spark, s, delivered, "second")
    deliveries.apply_delivery(spark, s, delivered, "second")
    stored = {name: spark.table(name).inputFiles() for name in deliveries.EVENT_MARTS}
    deliveries.apply_delivery(spark, s, delivered, "second")
    assert {name: spark.table(name).inputFiles() for name in deliveries.EVENT_MARTS} == stored
    assert contents(spark) == expected


def test_superseded_versions_are_removed_on_request(spark):
    for size in (3, 4, 5):
        materialize_table(spark.range(size).toDF("n"), "replaced_numbers")
    assert remove_superseded(spark, "replaced_numbers") == 2
    assert spark.table("replaced_numbers").count() == 5 and remove_superseded(spark, "replaced_numbers") == 0
    materialize_table(spark.range(2).toDF("m"), "replaced_numbers")
    assert spark.table("replaced_numbers").columns == ["m"]
