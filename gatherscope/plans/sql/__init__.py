"""DuckDB statements stating what several jobs return, used to test the Spark jobs.

Each ``<name>.sql`` file is one query over the raw exports registered as views
under their table names.  Queries may read the staging tables and the feature
tables listed in ``BLOCKS`` by name; ``statement(name)`` prepends them as
common table expressions so that every statement runs on the raw tables alone.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent

# Feature tables other statements may read by name, in dependency order.
BLOCKS = (
    "members_at_event",
    "event_rsvp_summary",
    "venue_distance",
    "event_topic_match",
    "event_timing",
    "group_event_metrics",
    "group_member_count",
    "group_topic_count",
    "group_topic_match",
    "member_engagement",
    "shared_members",
    "early_engagement",
    "mart_events",
    "group_rsvp_averages",
)


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "staging_views")


def statement(name: str) -> str:
    """A self-contained DuckDB statement for ``name``."""
    ctes = [_text("staging_views")]
    for block in BLOCKS:
        if block == name:
            break
        ctes.append(f"{block} AS (\n{_text(block)}\n)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_text(name)}\n)"
