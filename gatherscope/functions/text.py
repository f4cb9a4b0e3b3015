"""Text cleaning and topic matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest span from '<' to the next '>' without a line feed; a carriage return may be inside.
TAG_PATTERN = r"<[^>\n]*>"

# A parenthesised span with at least one character inside; '()' is left alone.
PARENTHESISED_PATTERN = r"\([^)]+\)"

# Leading or trailing Unicode white space (tab and no-break space included).
EDGE_WHITESPACE_PATTERN = r"(?U)^\s+|\s+$"


def strip_tags(text: Column) -> Column:
    """Delete HTML tags left to right; nothing is inserted and entities stay."""
    return F.regexp_replace(text, TAG_PATTERN, "")


def unicode_trim(text: Column) -> Column:
    """Trim all Unicode white space at both ends (``F.trim`` only trims spaces)."""
    return F.regexp_replace(text, EDGE_WHITESPACE_PATTERN, "")


def clean_hometown(hometown: Column) -> Column:
    """Drop parenthesised text, keep what precedes the first comma, then trim."""
    without_parens = F.regexp_replace(hometown, PARENTHESISED_PATTERN, "")
    first_part = F.get(F.split(without_parens, ","), 0)
    return unicode_trim(first_part)


def topic_occurs(text: Column, topic: Column) -> Column:
    """Whether ``topic`` occurs in ``text``, ignoring case by upper-casing both.

    The topic is a LIKE pattern: '%' matches any run and '_' any one character;
    every other character, backslash included, matches itself.  Topics without
    wildcards take the cheap substring path instead of compiling a pattern.
    Returns NULL when either side is NULL.
    """
    upper_text = F.upper(text)
    upper_topic = F.upper(topic)
    has_wildcard = upper_topic.contains("%") | upper_topic.contains("_")
    escaped = F.regexp_replace(upper_topic, r"\\", r"\\\\")
    pattern = F.concat(F.lit("%"), escaped, F.lit("%"))
    return F.when(has_wildcard, F.like(upper_text, pattern)).otherwise(upper_text.contains(upper_topic))
