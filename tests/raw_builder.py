"""Small raw exports built in a test, written as the four Parquet files a job reads."""

from __future__ import annotations

import os
import tempfile

from gatherscope.sources.raw import RAW_SCHEMAS


def write_raw(spark, groups=(), events=(), users=(), venues=()) -> str:
    folder = tempfile.mkdtemp(prefix="gatherscope-raw-")
    for table, rows in (("groups_raw", groups), ("events_raw", events), ("users_raw", users), ("venues_raw", venues)):
        df = spark.createDataFrame(list(rows), RAW_SCHEMAS[table])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def group(group_id, topics=("hiking",), name="Group", city="Oslo"):
    return (group_id, name, "<p>about</p>", "https://example.test/" + group_id, 1_600_000_000_000, city, 59.9, 10.7, list(topics))


def user(user_id, group_ids, joined=1_600_000_000_000, country="no"):
    return (user_id, "Oslo", country, "Oslo, Viken", [(g, joined + i) for i, g in enumerate(group_ids)])
