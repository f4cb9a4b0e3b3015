"""The skew-safe running total equals a plain window, also when keys are split into chunks."""

import datetime as dt
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatherscope.operators.numbering import number_rows_by_position
from gatherscope.operators.running import _split_table, row_number_within, running_total


def _rows():
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):  # one hot key with ties and NULL times
        t = None if i % 37 == 0 else base + dt.timedelta(hours=i // 3)
        rows.append(("hot", i, t, i % 4))
    for i in range(20):
        rows.append(("cold", i, base + dt.timedelta(days=i), 1))
    for i in range(15):
        rows.append((None, i, base + dt.timedelta(days=i % 5), 2))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), "k string, id long, t timestamp, w long")


@pytest.mark.parametrize("chunk_rows", [10, 1000])
def test_matches_window(table, chunk_rows):
    got = running_total(table, ["k"], ["t", "id"], "w", "rt", chunk_rows=chunk_rows)
    window = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id").rowsBetween(Window.unboundedPreceding, 0)
    want = table.withColumn("rt", F.sum("w").over(window))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_global_numbering_without_keys(table):
    got = row_number_within(table, [], ["k", "id"], "n", chunk_rows=25).select("n").collect()
    assert sorted(r.n for r in got) == list(range(1, table.count() + 1))


def test_event_numbers_are_one_to_n_and_stable(spark, sf_small):
    path = f"{sf_small}/events_raw.parquet"
    first = number_rows_by_position(spark.read.parquet(path), "event_id")
    again = number_rows_by_position(spark.read.parquet(path), "event_id").repartition(7)
    ids = [r.event_id for r in first.select("event_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    cols = ["event_id", "group_id", "name", "created"]
    assert Counter(map(tuple, first.select(*cols).collect())) == Counter(map(tuple, again.select(*cols).collect()))


@pytest.mark.parametrize("chunk_rows", [10, 1000])
def test_several_weights_share_one_pass(table, chunk_rows):
    from gatherscope.operators.running import running_totals

    got = running_totals(table, ["k"], ["t", "id"], {"a": "w", "b": F.lit(1)}, chunk_rows=chunk_rows)
    window = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id").rowsBetween(Window.unboundedPreceding, 0)
    want = table.withColumn("a", F.sum("w").over(window)).withColumn("b", F.count("*").over(window))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_rows_tied_on_the_first_column_are_split(spark):
    instant = dt.datetime(2024, 1, 1)
    tied = spark.createDataFrame([("hot", i, instant, i % 3) for i in range(400)], "k string, id long, t timestamp, w long")
    splits = _split_table(tied, ["k"], ["t", "id"], 50, 17).first()["_splits"]
    assert len(splits) == 7 and len({s.id for s in splits}) == 7
    got = running_total(tied, ["k"], ["t", "id"], "w", "rt", chunk_rows=50)
    totals = list(accumulate(i % 3 for i in range(400)))
    assert {r.id: r.rt for r in got.collect()} == dict(enumerate(totals))
