"""A stored table replaced whole at every micro-batch, addressed by batch id.

Batch ``b`` writes version ``v=b`` from the newest version older than ``b``
and the batch's rows.  A batch replayed after a failure therefore rewrites
the same version from the same inputs, which makes the upsert exactly-once
together with the stream's checkpoint.  Readers take the newest complete
version.  Versions this process wrote and no longer needs are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        found = []
        jvm = self.spark.sparkContext._jvm
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def _path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:012d}"

    def read_before(self, batch_id: int) -> DataFrame:
        older = [v for v in self.versions() if v < batch_id]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(older[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self._path(batch_id))
        self._written.append(batch_id)
        self._drop_superseded(batch_id)

    def _drop_superseded(self, batch_id: int) -> None:
        """Remove versions this process wrote that are older than the previous one."""
        jvm = self.spark.sparkContext._jvm
        _, fs = self._fs()
        keep = [v for v in self._written if v >= batch_id - 1]
        for v in self._written:
            if v < batch_id - 1:
                fs.delete(jvm.org.apache.hadoop.fs.Path(self._path(v)), True)
        self._written = keep

    def latest(self) -> DataFrame:
        found = self.versions()
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(found[-1]))


class AppendedTable:
    """A stored table to which every micro-batch adds one part, named by its id.

    Nothing stored earlier is written again.  A batch replayed after a failure
    replaces its own part, and parts that were not completed are not read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.parts = VersionedTable(spark, root, schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.parts.schema.names).write.mode("overwrite").parquet(self.parts._path(batch_id))

    def read(self, through: int | None = None) -> DataFrame:
        """All rows, or those of batches up to ``through``, with the batch that wrote them in column ``v``."""
        table = self.parts
        found = [v for v in table.versions() if through is None or v <= through]
        schema = T.StructType([*table.schema.fields, T.StructField("v", T.LongType())])
        if not found:
            return table.spark.createDataFrame([], schema)
        return table.spark.read.schema(schema).option("basePath", table.root).parquet(*map(table._path, found))
