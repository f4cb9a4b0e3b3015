"""Sinks: stored tables replaced as a whole or added to, and views readable by name."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherscope.session import scratch_path

# Versions that this process stored, by table, so that it can remove its own superseded ones.
_stored_versions: dict[str, list[str]] = defaultdict(list)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query made and run inside the block as soon as it ends.

    Otherwise they stay until the driver collects garbage, so that a job of many steps fills the disk with files that nothing reads again.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def _short_times(spark: SparkSession) -> Iterator[None]:
    """Write times as eight bytes instead of twelve."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and return the written copy.

    Later steps then start from files instead of recomputing ``df``, also when
    executors are lost.
    """
    path = scratch_path(df.sparkSession, purpose)
    with shuffles_freed(df.sparkSession), _short_times(df.sparkSession):
        df.select("*").write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it is counted to hold at most ``max_rows`` rows; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def table_location(spark: SparkSession, name: str) -> str:
    """Where a stored table lives: a folder named after it under the warehouse directory."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _current_version(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return described.first()["data_type"]


def _same_columns(spark: SparkSession, name: str, df: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]


def materialize_table(
    df: DataFrame, name: str, database: str | None = None, location: str | None = None, deliveries: Sequence[str] = ()
) -> DataFrame:
    """Store ``df`` as a Parquet table under ``name``, replacing any earlier version.

    Each version is written to a new folder below the table's location, and the
    name is then pointed at it in one step, so readers find the earlier or the new version at any time, and results that
    still read an earlier version stay valid.  Only when the columns change is the table dropped and created
    again.  Returns the version just stored, so downstream jobs read the
    stored copy instead of recomputing its lineage.  ``remove_superseded`` removes earlier versions.  A session view of the same name is
    dropped, since it would hide the table.  ``deliveries`` names what the version includes, for ``included_deliveries``.
    """
    spark = df.sparkSession
    qualified = f"{database}.{name}" if database else name
    path = location or table_location(spark, name if not database else f"{database}.db/{name}")
    version = f"{path}/version-{uuid.uuid4().hex[:12]}"
    with shuffles_freed(spark), _short_times(spark):
        df.select("*").write.parquet(f"{version}/{deliveries[-1]}" if deliveries else version, compression="zstd")
    for delivery in deliveries[:-1]:
        files, folder = _files(spark, f"{version}/{delivery}")
        files.mkdirs(folder)
    if not database:
        spark.catalog.dropTempView(name)
    exists = spark.catalog.tableExists(qualified)
    if exists and spark.catalog.getTable(qualified).tableType == "MANAGED":
        raise ValueError(f"{qualified} is a table that this library did not store")
    if exists and _same_columns(spark, qualified, df):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{version}'")
        spark.catalog.refreshTable(qualified)
    else:
        if exists:
            spark.sql(f"DROP TABLE {qualified}")
        # A version can have a folder for each delivery, which are no partitions.
        spark.catalog.createTable(qualified, path=version, source="parquet", schema=df.schema, recursiveFileLookup="true")
    _stored_versions[qualified].append(version)
    return spark.read.option("recursiveFileLookup", "true").schema(df.schema).parquet(version)


def included_deliveries(spark: SparkSession, name: str) -> list[str]:
    """The deliveries that the current version of a stored table includes."""
    files, version = _files(spark, _current_version(spark, name))
    return sorted(status.getPath().getName() for status in files.listStatus(version) if status.isDirectory())


def append_delivery(df: DataFrame, name: str, delivery: str) -> None:
    """Add rows to a stored table without touching the others.

    They are written aside and then moved into the table with one rename, so that readers see all of them or none.  A delivery that
    the table already includes isn't added again.
    """
    spark = df.sparkSession
    if delivery in included_deliveries(spark, name):
        return
    version = _current_version(spark, name)
    aside = f"{version.rsplit('/', 1)[0]}/arriving-{uuid.uuid4().hex[:12]}"
    with shuffles_freed(spark), _short_times(spark):
        df.select(*spark.table(name).columns).write.parquet(aside, compression="zstd")
    files, source = _files(spark, aside)
    if not files.rename(source, _files(spark, f"{version}/{delivery}")[1]):
        raise OSError(f"could not move {aside} into {name}")
    spark.catalog.refreshTable(name)


def remove_superseded(spark: SparkSession, name: str) -> int:
    """Remove the versions of a table that this process stored and has since replaced; returns how many.

    Results that still read one of them stop working.  Versions that other processes stored stay.
    """
    current = _files(spark, _current_version(spark, name))[1].getName()
    old = [version for version in _stored_versions[name] if not version.endswith(current)]
    for version in old:
        files, folder = _files(spark, version)
        files.delete(folder, True)
    _stored_versions[name] = [version for version in _stored_versions[name] if version not in old]
    return len(old)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a lazily computed result queryable by name in this session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
