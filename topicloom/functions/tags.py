"""Parsing of tag strings such as ``<python><spark>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_tags(tags: Column | str) -> Column:
    """Parse a tag string into an array, preserving order and spelling.

    Duplicate and empty tags are kept, so ``''`` yields one empty tag. Null input returns null.
    """
    return F.split(F.trim(F.translate(tags, "<>", " ")), " ")


def distinct_tags(tags: Column | str) -> Column:
    """Return the distinct tags in a tag string."""
    return F.array_distinct(parse_tags(tags))


def count_tags(tags: Column | str) -> Column:
    """Count the tags in a tag string, including duplicates. Null input returns 0."""
    return F.coalesce(F.array_size(parse_tags(tags)), F.lit(0))
