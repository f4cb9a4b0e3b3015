"""Groups that share members, against brute force."""

from collections import Counter
from itertools import combinations

from gatherscope.operators import overlap


def test_pairs_are_counted_by_many_tasks_and_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap, "PAIR_BLOCK", 4)
    monkeypatch.setattr(overlap, "PAIRS_AT_ONCE", 10)
    groups = {user: [f"g{i}" for i in range(12) if (i * user + user) % 5 < 3] for user in range(1, 30)}
    rows = [(user, [(g,) for g in [*ids, ids[0], None]]) for user, ids in groups.items()]
    users = spark.createDataFrame(rows, "user_id long, memberships array<struct<group_id:string>>")
    want = Counter(pair for ids in groups.values() for pair in combinations(sorted(ids), 2))
    counts = overlap.group_pair_counts(users)
    assert {(r.group_a, r.group_b): r.shared_users for r in counts.collect()} == want
    assert counts.rdd.getNumPartitions() > sum(want.values()) // 10
