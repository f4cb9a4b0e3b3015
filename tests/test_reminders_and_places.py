"""Meeting people, nearest venues, topic sets and cleaning, against plain Python over made-up rows."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from gatherscope import queries
from gatherscope.operators import attendance
from gatherscope.operators.nearby import nearest_places
from gatherscope.plans.cleaning import KEYS, clean_tables
from tests.raw_builder import group, user, write_raw


@pytest.mark.parametrize("block, crowd", [(3, 1), (500, 1), (3, 11), (500, 1_000)])
def test_people_met_most_often(spark, monkeypatch, block, crowd):
    monkeypatch.setattr(attendance, "BLOCK", block)
    monkeypatch.setattr(attendance, "CROWD", crowd)
    rng = random.Random(4)
    everyone = list(range(1, 61))
    events = [everyone, everyone, everyone[:40], [7], []] + [rng.sample(everyone, rng.choice([2, 3, 5, 12])) for _ in range(60)]
    rows = [(i, [(u, "YES") for u in people + people[:1]] + [(3, "no"), (None, "yes")]) for i, people in enumerate(events)]
    found = attendance.frequent_co_attendees(spark.createDataFrame(rows, "event_id long, rsvps array<struct<user_id:long, response:string>>"))
    shared = Counter(pair for people in events for pair in combinations(sorted(people), 2))
    expected = set()
    for one in everyone:
        met = sorted((-shared[tuple(sorted((one, other)))], other) for other in everyone if other != one)
        expected |= {(one, rank, other, -n) for rank, (n, other) in enumerate(met[:5], 1) if n}
    assert {tuple(row) for row in found.collect()} == expected


def test_one_crowded_event_needs_few_pairs(spark):
    rows = [(0, [(u, "yes") for u in range(20_000)]), (1, [(5, "yes"), (19_999, "yes")])]
    attendees = attendance.event_attendees(spark.createDataFrame(rows, "event_id long, rsvps array<struct<user_id:long, response:string>>"))
    candidates = attendance._candidates(attendees, attendance._search_bounds(attendees, 5))
    assert candidates.count() < 8 * 20_000


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in point] for point in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_010 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_places_everywhere_on_the_globe(spark):
    rng = random.Random(8)
    spots = [(89.9, 10.0), (89.95, -170.0), (0.0, 179.99), (0.01, -179.99), (-90.0, 0.0), (60.0, 10.0)]
    spots += [(60 + rng.gauss(0, 0.01), 10 + rng.gauss(0, 0.01)) for _ in range(60)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places = [(i // 2, *spot) for i, spot in enumerate(spots + spots[:9])] + [(500 + i, 60.0, 10.0) for i in range(30)]
    odd = [(900, None, 1.0), (901, 91.0, 1.0), (902, float("nan"), 1.0), (None, 60.0, 10.0), (903, 1.0, float("inf"))]
    points = [(f"g{i}", lat + 0.001, lon) for i, (lat, lon) in enumerate(spots[2:40])] + [("pole", 90.0, 55.0), ("line", 0.0, -180.0), ("lost", None, 1.0)]
    found = nearest_places(
        spark.createDataFrame(points, "point string, lat double, lon double"), spark.createDataFrame(places + odd, "place long, lat double, lon double")
    )
    by_point = {}
    for row in found.orderBy("rank").collect():
        by_point.setdefault(row.point, []).append((row.place, row.distance_m))
    assert set(by_point) == {name for name, *_ in points} - {"lost"}
    for name, *here in points[:-1]:
        nearest = {}
        for place, *there in places:
            nearest[place] = min(metres(here, there), nearest.get(place, math.inf))
        expected = sorted((round(distance, 4), place) for place, distance in nearest.items())[:5]
        assert [(round(distance, 4), place) for place, distance in by_point[name]] == expected, name


def test_few_places_are_all_returned(spark):
    points = spark.createDataFrame([("a", 10.0, 10.0)], "point string, lat double, lon double")
    places = spark.createDataFrame([(1, -10.0, -170.0), (2, 10.0, 11.0)], "place long, lat double, lon double")
    assert [row.place for row in nearest_places(points, places).orderBy("rank").collect()] == [2, 1]
    assert nearest_places(points, places.limit(0)).isEmpty()


def test_topic_sets_equal_a_count_of_all_sets(spark):
    rng = random.Random(2)
    themes = [["Art", "Music", "Film", "Wine"], ["hiking", "Snow", "maps"]]
    chosen = [rng.sample("abcdef", rng.randint(0, 4)) + rng.choice([*themes, []]) for _ in range(80)]
    rows = [group(f"g{i}", [*topics, *[t.upper() for t in topics[:2]], None]) for i, topics in enumerate(chosen)]
    counts = Counter()
    for topics in chosen:
        own = sorted({t.lower() for t in topics})
        counts.update(found for size in range(3, len(own) + 1) for found in combinations(own, size))
    often = {found: n for found, n in counts.items() if n >= 3}
    closed = {(found, len(found), n) for found, n in often.items() if not any(set(found) < set(more) and m == n for more, m in often.items())}
    result = queries.frequent_topic_sets(spark, write_raw(spark, groups=rows)).collect()
    assert closed and {(tuple(row.topics), row.topic_count, row.group_count) for row in result} == closed


def test_cleaned_tables_need_no_more_cleaning(spark, odd_dir):
    first = {row.table_name: row for row in queries.clean_source_tables(spark, odd_dir).collect()}
    for name, row in first.items():
        raw, kept, aside = spark.read.parquet(f"{odd_dir}/{name}.parquet"), spark.table(f"{name}_clean"), spark.table(f"{name}_quarantine")
        assert raw.exceptAll(kept.unionByName(aside.drop("reason"))).isEmpty() and raw.count() == kept.count() + aside.count() == row.rows_read
        assert aside.where("reason is null").isEmpty()
    files = {name: spark.read.parquet(*spark.table(f"{name}_clean").inputFiles()) for name in KEYS}
    for row in clean_tables(spark, files).collect():
        assert (row.null_key_rows, row.repeated_key_rows, row.rows_kept) == (0, 0, first[row.table_name].rows_kept)


def test_survival_of_a_hand_worked_group(spark):
    day, start = 86_400_000, 1_500_000_000_000
    last_answers = {1: 10, 2: 10, 3: 40, 4: 390, 5: None}
    users = [user(u, ["g1"], joined=start) for u in last_answers]
    answers = [(u, start + days * day, "yes", 0) for u, days in last_answers.items() if days] + [(9, start + 400 * day, "no", 0)]
    events = [("g1", "Walk", None, start, start + day, None, None, None, "past", answers)]
    found = queries.member_survival_curves(spark, write_raw(spark, groups=[group("g1")], users=users, events=events)).orderBy("day").collect()
    # Five members; one is gone at once, two after 10 days and one after 40, and one is still active.
    assert [(r.day, r.at_risk, r.lapsed) for r in found] == [(0, 5, 1), (10, 4, 2), (40, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([0.8, 0.4, 0.2])


def test_people_met_at_small_events_are_counted_without_joins(spark):
    rows = [(i, [(u, "yes") for u in range(i, i + 30)]) for i in range(50)]
    attendees = attendance.event_attendees(spark.createDataFrame(rows, "event_id long, rsvps array<struct<user_id:long, response:string>>"))
    counted = attendance._counted_in_full(attendees, spark.createDataFrame([(7,)], "user_id long").hint("broadcast"))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert counted.where("user_id = 7").isEmpty() and counted.where("user_id = 8 and other_user = 9").first().shared_events == 9
