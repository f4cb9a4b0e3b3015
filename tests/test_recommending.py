"""Recommended groups and most similar groups, against brute force over made-up memberships."""

import random
from collections import Counter
from itertools import permutations

from gatherscope import queries
from tests.raw_builder import group, user, write_raw


def _made_up(n_users, n_groups, seed):
    """Few groups are popular, most are small."""
    rng = random.Random(seed)
    return {u: {f"g{int(n_groups * rng.random() ** 3):03}" for _ in range(rng.choice([1, 2, 3, 8, 25]))} for u in range(n_users)}


def _links(joined):
    return Counter(pair for groups in joined.values() for pair in permutations(groups, 2))


def test_recommendations_and_similar_groups_equal_brute_force(spark):
    joined = _made_up(400, 90, 5)
    known = {f"g{i:03}" for i in range(0, 90) if i % 7}
    source = write_raw(spark, groups=[group(g) for g in sorted(known)], users=[user(u, sorted(g)) for u, g in joined.items()])
    links = _links(joined)

    expected = set()
    for one, groups in joined.items():
        scores = {c: sum(links[g, c] for g in groups & known) for c in known - groups}
        best = sorted((-score, c) for c, score in scores.items() if score)[:5]
        expected |= {(one, rank, c, -score) for rank, (score, c) in enumerate(best, 1)}
    assert {tuple(row) for row in queries.group_recommendations_by_overlap(spark, source).collect()} == expected

    similar = set()
    for one in known:
        best = sorted((-n, other) for (g, other), n in links.items() if g == one)[:5]
        similar |= {(one, rank, other, -n) for rank, (n, other) in enumerate(best, 1)}
    found = queries.top_similar_groups(spark, source)
    assert {(r.group_id, r.rank, r.other_group, r.shared_users) for r in found.collect()} == similar

    mart = queries.mart_group_similarity(spark, source)
    rows = mart.collect()
    assert {(r.group_id, r.other_group): r.shared_users for r in rows} == {pair: n for pair, n in links.items() if pair[0] in known}
    assert [(r.group_id, -r.shared_users) for r in rows] == sorted((r.group_id, -r.shared_users) for r in rows)
    assert all(r.group_name == "Group" and (r.other_group_link is not None) == (r.other_group in known) for r in rows)
