"""Streaming jobs over the raw exports.

Each ``start_*`` function starts a query over ``source`` (a Parquet file or a
folder that receives new files), keeps its result in ``output`` and its
progress in ``checkpoint``, and returns the running query.  Restarting with
the same folders continues where the last run stopped.  ``run_*`` processes
everything available now and returns the stored result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gatherscope.operators.event_features import POSITIVE_RESPONSES
from gatherscope.operators.running import row_number_within
from gatherscope.sources.raw import EVENTS_RAW, USERS_RAW
from gatherscope.streaming.store import AppendedTable, VersionedTable

ANSWER_TOTALS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("event_rows", T.LongType()),
        T.StructField("answer_rows", T.LongType()),
        T.StructField("yes_count", T.LongType()),
        T.StructField("no_count", T.LongType()),
        T.StructField("waitlist_count", T.LongType()),
    ]
)
HOURLY_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("response", T.StringType()),
        T.StructField("answers", T.LongType()),
    ]
)
MEMBER_PAIRS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("latest_join", T.TimestampType()),
    ]
)
MEMBERSHIP_TOTALS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("membership_rows", T.LongType()),
        T.StructField("distinct_members", T.LongType()),
        T.StructField("latest_join", T.TimestampType()),
    ]
)
MEMBER_HISTORY = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("joined_at", T.TimestampType()),
        T.StructField("member_count", T.LongType()),
    ]
)
FULL_EVENT_ALERTS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("rsvp_limit", T.LongType()),
        T.StructField("yes_count", T.LongType()),
    ]
)
EVENT_KEY = ["group_id", "name", "time"]
EVENT_ANSWERS = T.StructType([EVENTS_RAW[key] for key in [*EVENT_KEY, "rsvps"]])
ANSWER_BURSTS = T.StructType(
    [EVENTS_RAW[key] for key in EVENT_KEY]
    + [T.StructField(name, T.LongType()) for name in ("burst_start", "burst_end", "answers")]
)
#: Longest pause between two answers of one burst, in milliseconds, and the fewest answers that make one.
BURST_PAUSE = 3_600_000
LEAST_BURST = 5


def _stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """Stream a folder of Parquet files; a single file is streamed as its folder filtered to that name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _keys_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(previous: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``previous`` with the same key (NULL keys equal)."""
    kept = previous.join(updates.select(*keys), _keys_equal(previous, updates.select(*keys), keys), "left_anti")
    return kept.unionByName(updates.select(*previous.columns))


def _start(df: DataFrame, checkpoint: str, mode: str, handler, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _count_responses(value: str | None = None) -> Column:
    pred = (lambda r: F.lower(r["response"]).isNotNull()) if value is None else (
        lambda r: F.lower(r["response"]) == value
    )
    return F.coalesce(F.array_size(F.filter("rsvps", pred)), F.lit(0)).cast("long")


def start_group_answer_totals(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-group totals held in the stream's state; each batch upserts the groups it changed."""
    events = _stream(spark, source, EVENTS_RAW, max_files).where(F.col("group_id").isNotNull())
    totals = events.groupBy("group_id").agg(
        F.count("*").alias("event_rows"),
        F.sum(_count_responses()).alias("answer_rows"),
        F.sum(_count_responses("yes")).alias("yes_count"),
        F.sum(_count_responses("no")).alias("no_count"),
        F.sum(_count_responses("waitlist")).alias("waitlist_count"),
    )
    store = VersionedTable(spark, output, ANSWER_TOTALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(*[F.col(f.name).cast(f.dataType) for f in ANSWER_TOTALS.fields])
        store.write(upsert(store.read_before(batch_id), typed, ["group_id"]), batch_id)

    return _start(totals, checkpoint, "update", handle, available_now)


def start_hourly_answer_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Answers per UTC hour and response; no watermark, so a late answer still updates its hour."""
    answers = (
        _stream(spark, source, EVENTS_RAW, max_files)
        .select(F.explode("rsvps").alias("r"))
        .where(F.col("r.when").isNotNull())
        .select(F.timestamp_millis(F.col("r.when")).alias("ts"), F.lower(F.col("r.response")).alias("response"))
    )
    counts = answers.groupBy(F.window("ts", "1 hour").alias("w"), "response").agg(F.count("*").alias("answers"))
    store = VersionedTable(spark, output, HOURLY_COUNTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(F.col("w.start").alias("window_start"), "response", F.col("answers").cast("long"))
        store.write(upsert(store.read_before(batch_id), typed, ["window_start", "response"]), batch_id)

    return _start(counts, checkpoint, "update", handle, available_now)


def start_group_membership_totals(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Membership totals per group.

    The stream's state keeps one row per (group, user); each batch upserts the
    pairs it changed into a pair table and recomputes the totals of the groups
    those pairs belong to, which gives exact distinct member counts.
    """
    memberships = (
        _stream(spark, source, USERS_RAW, max_files)
        .select("user_id", F.explode("memberships").alias("m"))
        .where(F.col("m.group_id").isNotNull())
        .select("user_id", F.col("m.group_id").alias("group_id"), F.timestamp_millis(F.col("m.joined")).alias("joined"))
    )
    pairs = memberships.groupBy("group_id", "user_id").agg(
        F.count("*").alias("rows"), F.max("joined").alias("latest_join")
    )
    pair_store = VersionedTable(spark, f"{output.rstrip('/')}/_pairs", MEMBER_PAIRS)
    store = VersionedTable(spark, output, MEMBERSHIP_TOTALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*[F.col(f.name).cast(f.dataType) for f in MEMBER_PAIRS.fields])
        current_pairs = upsert(pair_store.read_before(batch_id), changed, ["group_id", "user_id"])
        pair_store.write(current_pairs, batch_id)
        stored_pairs = pair_store.latest()
        touched = changed.select("group_id").distinct()
        totals = (
            stored_pairs.join(touched, "group_id", "left_semi")
            .groupBy("group_id")
            .agg(
                F.sum("rows").cast("long").alias("membership_rows"),
                F.count("*").cast("long").alias("distinct_members"),
                F.max("latest_join").alias("latest_join"),
            )
        )
        store.write(upsert(store.read_before(batch_id), totals, ["group_id"]), batch_id)

    return _start(pairs, checkpoint, "update", handle, available_now)


def start_member_history(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """The membership growth table, renumbered for every group that receives joins.

    A late join shifts the positions of later rows of its group, so the
    stored rows of touched groups are merged with the new ones and numbered
    again; other groups keep their stored rows.
    """
    rows = (
        _stream(spark, source, USERS_RAW, max_files)
        .select("user_id", F.explode("memberships").alias("m"))
        .select(F.col("m.group_id").alias("group_id"), "user_id", F.timestamp_millis(F.col("m.joined")).alias("joined_at"))
    )
    store = VersionedTable(spark, output, MEMBER_HISTORY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = store.read_before(batch_id)
        touched = batch.select("group_id").distinct()
        stored_touched = previous.join(touched, _keys_equal(previous, touched, ["group_id"]), "left_semi")
        untouched = previous.join(touched, _keys_equal(previous, touched, ["group_id"]), "left_anti")
        merged = stored_touched.select("group_id", "user_id", "joined_at").unionByName(batch)
        renumbered = row_number_within(merged, ["group_id"], ["joined_at", "user_id"], "member_count")
        store.write(untouched.unionByName(renumbered.select(*untouched.columns)), batch_id)

    return _start(rows, checkpoint, "append", handle, available_now)


def start_full_event_alerts(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Events whose yes answers reach a positive limit, appended by the exactly-once file sink."""
    events = _stream(spark, source, EVENTS_RAW, max_files)
    alerts = (
        events.where(F.col("rsvp_limit") > 0)
        .select(
            "group_id",
            "name",
            F.timestamp_millis("time").alias("start_time"),
            "rsvp_limit",
            _count_responses("yes").alias("yes_count"),
        )
        .where(F.col("yes_count") >= F.col("rsvp_limit"))
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def answer_bursts(events: DataFrame) -> DataFrame:
    """Runs of at least ``LEAST_BURST`` answers to one event without a pause longer than ``BURST_PAUSE``; equal answers count once.

    The rows of an event meet before their answers are taken apart, so that only one shuffle is needed and names travel once a row.
    """
    answers = events.repartition(*EVENT_KEY).select(*EVENT_KEY, F.inline("rsvps")).where(F.col("when").isNotNull())
    in_order = Window.partitionBy(*EVENT_KEY).orderBy("when")
    at_once = answers.distinct().groupBy(*EVENT_KEY, "when").agg(F.count("*").alias("n"))
    pause = F.col("when") - F.lag("when").over(in_order)
    begun = at_once.withColumn("begins", F.coalesce(pause > BURST_PAUSE, F.lit(True)).cast("int"))
    numbered = begun.withColumn("burst", F.sum("begins").over(in_order))
    bursts = numbered.groupBy(*EVENT_KEY, "burst").agg(
        F.min("when").alias("burst_start"), F.max("when").alias("burst_end"), F.sum("n").alias("answers")
    )
    return bursts.where(F.col("answers") >= LEAST_BURST).drop("burst")


def start_answer_bursts(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Bursts of answers per event, revised when late answers extend or join them.

    Each batch stores its events with their answers, and then the bursts of the events it touched, found from all their answers.
    As answers are never withdrawn, an event with bursts keeps some, and those of its latest batch are all it has.
    """
    answers = _stream(spark, source, EVENTS_RAW, max_files).select(*EVENT_KEY, "rsvps").where(F.array_size("rsvps") > 0)
    stored_answers = AppendedTable(spark, f"{output.rstrip('/')}/_answers", EVENT_ANSWERS)
    store = AppendedTable(spark, output, ANSWER_BURSTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored_answers.append(batch, batch_id)
        known = stored_answers.read(through=batch_id)
        arrived, earlier = known.where(F.col("v") == batch_id), known.where(F.col("v") < batch_id)
        touched = arrived.select(*EVENT_KEY).distinct()
        of_touched = earlier.join(touched, _keys_equal(earlier, touched, EVENT_KEY), "left_semi")
        events = arrived if earlier.isEmpty() else arrived.unionByName(of_touched)
        store.append(answer_bursts(events), batch_id)

    return _start(answers, checkpoint, "append", handle, available_now)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def run_group_answer_totals(spark, source, output, checkpoint, max_files=None) -> DataFrame:
    _finish(start_group_answer_totals(spark, source, output, checkpoint, max_files))
    return VersionedTable(spark, output, ANSWER_TOTALS).latest()


def run_hourly_answer_counts(spark, source, output, checkpoint, max_files=None) -> DataFrame:
    _finish(start_hourly_answer_counts(spark, source, output, checkpoint, max_files))
    return VersionedTable(spark, output, HOURLY_COUNTS).latest()


def run_group_membership_totals(spark, source, output, checkpoint, max_files=None) -> DataFrame:
    _finish(start_group_membership_totals(spark, source, output, checkpoint, max_files))
    return VersionedTable(spark, output, MEMBERSHIP_TOTALS).latest()


def run_member_history(spark, source, output, checkpoint, max_files=None) -> DataFrame:
    _finish(start_member_history(spark, source, output, checkpoint, max_files))
    return VersionedTable(spark, output, MEMBER_HISTORY).latest()


def run_full_event_alerts(spark, source, output, checkpoint, max_files=None) -> DataFrame:
    _finish(start_full_event_alerts(spark, source, output, checkpoint, max_files))
    return spark.read.schema(FULL_EVENT_ALERTS).parquet(output)


def run_answer_bursts(spark, source, output, checkpoint, max_files=None) -> DataFrame:
    _finish(start_answer_bursts(spark, source, output, checkpoint, max_files))
    found = AppendedTable(spark, output, ANSWER_BURSTS).read()
    latest = found.withColumn("latest", F.max("v").over(Window.partitionBy(*EVENT_KEY))).where(F.col("v") == F.col("latest"))
    times = [F.timestamp_millis(name).alias(name) for name in ("burst_start", "burst_end")]
    return latest.select("group_id", "name", F.timestamp_millis("time").alias("start_time"), *times, "answers")
