"""Readers for the raw exports and writers for stored tables."""

from gatherscope.sources.raw import (
    RAW_SCHEMAS,
    RawSources,
    SchemaMismatch,
    load_raw_sources,
    read_raw_table,
    validate_raw_file,
)
from gatherscope.sources.tables import materialize_table, publish_view

__all__ = [
    "RAW_SCHEMAS",
    "RawSources",
    "SchemaMismatch",
    "load_raw_sources",
    "read_raw_table",
    "validate_raw_file",
    "materialize_table",
    "publish_view",
]
