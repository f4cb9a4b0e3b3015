"""Topics are found as whole words and literally, over made-up events."""

from gatherscope.plans.suggestions import topics_in_events


def test_topics_are_found_literally_between_other_characters(spark):
    topics = ["art", "c++", "100%", "a_b", "live music", "música", "\\e", "!!", "#tag", "new\nline", "o'neil (uk)"]
    texts = {
        1: ("Art, Live Music", None, {"art", "live music"}),
        2: ("party", "smart arts and live  music", set()),
        3: (None, "C++ and 100% of a_b", {"c++", "100%", "a_b"}),
        4: ("c and 100 axb", "músicas", set()),
        5: ("MÚSICA", "música \\e!! x#tag", {"música", "\\e"}),
        6: ("#tag", "1art art2 éart", {"#tag"}),
        7: ("new", "line", set()),
        8: ("o'neil (uk).", "a new\nline", {"o'neil (uk)", "new\nline"}),
        9: (None, None, set()),
    }
    events = spark.createDataFrame([(i, *row[:2]) for i, row in texts.items()], "event_id long, name string, description string")
    found = topics_in_events(events, spark.createDataFrame([(t,) for t in topics], "topics string"))
    assert sorted(map(tuple, found.collect())) == sorted((i, topic) for i, row in texts.items() for topic in row[2])
