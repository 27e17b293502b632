"""Parsing of CSV records stored in a string column.

``from_csv`` pads short records and truncates long ones without reporting the original field
count, which validation needs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a double-quoted field with backslash escapes, or anything up to the next comma.
_FIELD_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_ESCAPE_PATTERN = r'\\(["\\])'


def split_record(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes. Malformed quoting is treated as plain text."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Backslashes are literal, except for escapes within quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.regexp_replace(inner, _ESCAPE_PATTERN, "$1")).otherwise(
        field
    )
