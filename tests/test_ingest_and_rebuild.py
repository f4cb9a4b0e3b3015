"""Ingest rejects mistyped files without replacing anything; a rebuild stores every table under its name."""

import os
import tempfile

import pytest

from gatherscope.sources.tables import materialize_table
from gatherscope import queries


def test_stored_table_replaces_a_view_of_its_name(spark):
    spark.range(2).createOrReplaceTempView("numbers_by_name")
    materialize_table(spark.range(4).toDF("n"), "numbers_by_name")
    assert spark.table("numbers_by_name").count() == 4


def test_earlier_version_stays_readable(spark):
    first = materialize_table(spark.range(3).toDF("n"), "versioned_numbers")
    second = materialize_table(spark.range(5).toDF("n"), "versioned_numbers")
    assert (first.count(), second.count(), spark.table("versioned_numbers").count()) == (3, 5, 5)
