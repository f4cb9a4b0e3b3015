"""Each check returns exactly the violations planted in small built tables."""

from gatherscope.plans import checks


def test_not_null_and_unique(spark):
    venues = spark.createDataFrame([(1, "a"), (1, "b"), (None, None), (2, "c")], "venue_id long, name string")
    assert [r.venue_id for r in checks.not_null(venues, "venue_id").collect()] == [None]
    assert [tuple(r) for r in checks.unique(venues, "venue_id").collect()] == [(1, 2)]


def test_relationships_and_accepted_values(spark):
    parents = spark.createDataFrame([("g1",), ("g2",)], "group_id string")
    children = spark.createDataFrame(
        [("g1",), ("g3",), ("g3",), (None,), ("G1",)], "group_id string"
    )
    got = {tuple(r) for r in checks.relationships(children, "group_id", parents, "group_id", "n").collect()}
    assert got == {("g3", 2), ("G1", 1)}
    answers = spark.createDataFrame([("yes",), (" yes ",), ("maybe",), (None,), ("no",)], "response string")
    bad = {tuple(r) for r in checks.accepted_values(answers, "response", checks.ACCEPTED_RESPONSES).collect()}
    assert bad == {(" yes ", 1), ("maybe", 1)}


def test_report_runs_all_nine(spark, sf_small):
    from gatherscope import queries

    rows = queries.run_data_checks(spark, sf_small).collect()
    assert len(rows) == 9
    by_check = {(r.check_type, r.table_name, r.column_name): r for r in rows}
    assert by_check[("not_null", "stg_events", "event_id")].passed
    assert by_check[("unique", "stg_events", "event_id")].passed
    assert not by_check[("not_null", "stg_venues", "venue_id")].passed
