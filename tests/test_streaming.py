"""Streams over files arriving in several batches and runs equal the batch jobs, restarts included."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatherscope import queries
from gatherscope.sources.raw import EVENTS_RAW, USERS_RAW
from gatherscope.streaming import jobs


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def run_root():
    return tempfile.mkdtemp(prefix="gatherscope-stream-run-")


def test_member_history_with_late_joins_and_restart(spark, sf_small, run_root):
    src = f"{sf_small}/users_raw.parquet"
    raw = spark.read.schema(USERS_RAW).parquet(src)
    folder = os.path.join(run_root, "source")
    # Users arrive in four files over two runs; later files hold joins dated before stored ones.
    raw.where(F.col("user_id") % 4 == 0).coalesce(1).write.parquet(folder, mode="append")
    raw.where(F.col("user_id") % 4 == 1).coalesce(1).write.parquet(folder, mode="append")
    out, ckpt = os.path.join(run_root, "out"), os.path.join(run_root, "ckpt")
    jobs.run_member_history(spark, folder, out, ckpt, max_files=1)
    raw.where(F.col("user_id") % 4 >= 2).coalesce(2).write.parquet(folder, mode="append")
    streamed = jobs.run_member_history(spark, folder, out, ckpt, max_files=1)

    batch = queries.member_history(spark, sf_small)
    key = ["group_id", "user_id", "joined_at"]
    assert _rows(streamed.select(*key)) == _rows(batch.select(*key))
    positions = streamed.groupBy("group_id").agg(F.count("*").alias("n"), F.sum("member_count").alias("s"))
    assert all(r.s == r.n * (r.n + 1) // 2 for r in positions.collect())
    ordered = streamed.groupBy("group_id").agg(F.sort_array(F.collect_list(F.struct("member_count", "joined_at"))).alias("rows"))
    for r in ordered.collect():
        times = [x.joined_at for x in r.rows]
        dated = [t for t in times if t is not None]
        assert times[: len(times) - len(dated)] == [None] * (len(times) - len(dated))
        assert dated == sorted(dated)


def test_late_answers_extend_and_join_bursts(spark, run_root):
    # Events and answers made up for this test; minutes after the first answer.
    def event(minutes, name="Picnic"):
        answers = [(100 + m, m * 60_000, "yes", 0) for m in minutes]
        return ("g1", name, None, 0, 9_000_000_000, 0, None, None, "past", answers)

    folder, out, ckpt = (os.path.join(run_root, name) for name in ("source", "out", "ckpt"))
    deliveries = [[event([0, 10, 20, 30, 40]), event([0, 1, 2, 3], name=None)], [event([150, 160, 170, 180, 190, 40])], [event([100])], [event([5], name=None)]]
    found = []
    for rows in deliveries:
        spark.createDataFrame(rows, EVENTS_RAW).coalesce(1).write.parquet(folder, mode="append")
        bursts = jobs.run_answer_bursts(spark, folder, out, ckpt).select("name", F.unix_timestamp("burst_start") / 60, F.unix_timestamp("burst_end") / 60, "answers")
        found.append({tuple(row) for row in bursts.collect()})
    first, second, joined, unnamed = ("Picnic", 0, 40, 5), ("Picnic", 150, 190, 5), ("Picnic", 0, 190, 11), (None, 0, 5, 5)
    assert found == [{first}, {first, second}, {joined}, {joined, unnamed}]
