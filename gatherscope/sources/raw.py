"""Scans of the four raw exports with their declared nested schemas.

The exports are Parquet files named ``<table>.parquet`` inside one folder.
Each is read with an explicit schema (no inference), after checking the file's
own footer schema so that a missing or retyped column fails loudly instead of
turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RSVP = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("when", T.LongType()),
        T.StructField("response", T.StringType()),
        T.StructField("guests", T.LongType()),
    ]
)

MEMBERSHIP = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("joined", T.LongType()),
    ]
)

EVENTS_RAW = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("rsvp_limit", T.LongType()),
        T.StructField("venue_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rsvps", T.ArrayType(RSVP)),
    ]
)

GROUPS_RAW = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
    ]
)

USERS_RAW = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("hometown", T.StringType()),
        T.StructField("memberships", T.ArrayType(MEMBERSHIP)),
    ]
)

VENUES_RAW = T.StructType(
    [
        T.StructField("venue_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "groups_raw": GROUPS_RAW,
    "events_raw": EVENTS_RAW,
    "users_raw": USERS_RAW,
    "venues_raw": VENUES_RAW,
}

# Column holding each table's nested collection, used for element counts.
NESTED_COLUMN = {"groups_raw": "topics", "events_raw": "rsvps", "users_raw": "memberships", "venues_raw": None}


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or stores it with another type."""


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    """Declared and stored types agree, ignoring nullability."""
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(f.name in found_fields and _same_type(f.dataType, found_fields[f.name]) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    return declared == found


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def validate_raw_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Compare the file's footer schema with the declared one (reads metadata only)."""
    found = spark.read.parquet(path).schema
    found_fields = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found_fields:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, found_fields[field.name]):
            problems.append(
                f"column {field.name} is {found_fields[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_raw_table(spark: SparkSession, source_dir: str, table: str, validate: bool = True) -> DataFrame:
    """Scan one raw export with its declared schema."""
    schema = RAW_SCHEMAS[table]
    path = raw_path(source_dir, table)
    if validate:
        validate_raw_file(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RawSources:
    """The four raw exports as lazy DataFrames."""

    groups: DataFrame
    events: DataFrame
    users: DataFrame
    venues: DataFrame


def load_raw_sources(spark: SparkSession, source_dir: str, validate: bool = True) -> RawSources:
    """Read all four exports from one folder; validation runs before any data is read."""
    return RawSources(
        groups=read_raw_table(spark, source_dir, "groups_raw", validate),
        events=read_raw_table(spark, source_dir, "events_raw", validate),
        users=read_raw_table(spark, source_dir, "users_raw", validate),
        venues=read_raw_table(spark, source_dir, "venues_raw", validate),
    )
