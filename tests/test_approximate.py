"""Approximate jobs: exact where promised, within bounds elsewhere, on built inputs."""

from collections import Counter

from gatherscope import queries
from tests.raw_builder import group, user, write_raw


def test_jaccard_finds_similar_pairs_and_reports_exact_values(spark):
    # Made-up membership sets: g1 and g2 hold 10 users each and share 8 (J = 8/12); g3 shares one user
    # with each (J = 1/17); g4 and g5 have the same single member (J = 1).
    users = [user(1, ["g1", "g2", "g3"])]
    users += [user(u, ["g1", "g2"]) for u in range(2, 9)]
    users += [user(u, ["g1"]) for u in (9, 10)] + [user(u, ["g2"]) for u in (30, 31)]
    users += [user(u, ["g3"]) for u in range(11, 19)]
    users.append(user(40, ["g4", "g5"]))
    folder = write_raw(spark, groups=[group(g) for g in ("g1", "g2", "g3", "g4", "g5")], users=users)
    got = {(r.group_a, r.group_b): r.jaccard for r in queries.approx_group_jaccard(spark, folder).collect()}
    assert got[("g4", "g5")] == 1.0
    assert abs(got[("g1", "g2")] - 8 / 12) < 1e-12
    assert ("g1", "g3") not in got and ("g2", "g3") not in got


def test_sample_sizes_and_submultiset(spark):
    # Made-up answers: group a has 250 answer rows with repeats, group b has 30.
    events = []
    for e in range(5):
        rsvps = [(u % 40, 1_600_000_000_000 + u, "yes", 0) for u in range(50)]
        events.append(("a", f"e{e}", None, 1_600_000_000_000, 1_700_000_000_000, None, None, None, "past", rsvps))
    events.append(("b", "x", None, 1, 2, None, None, None, "past", [(u, 5, "no", 0) for u in range(30)]))
    folder = write_raw(spark, events=events)
    rows = queries.sample_answers_per_group(spark, folder).collect()
    sizes = Counter(r.group_id for r in rows)
    assert sizes == {"a": 100, "b": 30}
    population = Counter((e[0], r[0], r[1]) for e in events for r in e[9])
    drawn = Counter((r.group_id, r.user_id, int(r.responded_at.timestamp() * 1000)) for r in rows)
    assert all(population[k] >= v for k, v in drawn.items())
