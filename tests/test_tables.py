"""Storing steps of a job."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gatherscope.sources.tables import materialize_table, stored


def _shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {str(path) for folder in manager.localDirsString() for path in Path(folder).rglob("shuffle_*")}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 5_000).alias("key")).count()
    before = _shuffle_files(spark)
    assert stored(counts, "counts").count() == 5_000
    left = {name for name in _shuffle_files(spark) - before if name.endswith(".data")}
    # The final count of rows has a shuffle of its own, of one row per file.
    assert sum(Path(name).stat().st_size for name in left) < 2_000


def test_tables_are_stored_compactly(spark):
    times = spark.range(100).select(F.timestamp_millis(F.col("id") * 1_001).alias("at"))
    kept = materialize_table(times, "stored_times")
    for df in (kept, stored(times, "times")):
        column = pq.ParquetFile(urlparse(df.inputFiles()[0]).path).metadata.row_group(0).column(0)
        assert (column.physical_type, column.compression) == ("INT64", "ZSTD")
        assert sorted(df.collect()) == sorted(times.collect())
