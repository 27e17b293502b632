"""Safe type conversions that return null for invalid values instead of failing or overflowing.

Strings are validated against a regex first, because Spark's casts accept more than the source
formats allow, such as ``2020-1`` for a date or ``1e3`` for a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_FRACTION_PATTERN = r"(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = rf"[0-9]{{1,2}}:[0-9]{{2}}(?::[0-9]{{2}}{_FRACTION_PATTERN})?(?: ?(?:[A-Z]{{1,4}}|[+-][0-9:]+))?"
_DATE_LENGTH = len("yyyy-MM-dd")
_SECONDS_PER_DAY = 86_400


def parse_field(text: Column, target: DataType) -> Column:
    """Parse a field of a text export without trimming it. Empty strings become null.

    Integers must have no fractional part. A date may be followed by a space and a time.
    """
    match target:
        case StringType():
            return F.nullif(text, F.lit(""))
        case IntegralType():
            return _cast_match(text, _INTEGER_PATTERN, target)
        case DateType():
            return _cast_match(
                text, _DATE_PATTERN, target, dropped=f"(?: {_TIME_PATTERN})?"
            )
        case _:
            return convert(text, StringType(), target)


def convert(value: Column, source: DataType, target: DataType) -> Column:
    """Convert between column types, allowing truncation.

    Fractions are truncated toward zero and timestamps to their UTC date. Strings are trimmed of
    spaces first. Booleans, NaN and infinity become null when converted to a numeric type.
    """
    if source == target:
        return value
    match source, target:
        case StringType(), IntegralType():
            return _cast_match(
                F.trim(value), _INTEGER_PATTERN, target, dropped=_FRACTION_PATTERN
            )
        case StringType(), FractionalType():
            return _finite_or_null(
                _cast_match(F.trim(value), _INTEGER_PATTERN + _FRACTION_PATTERN, target)
            )
        case StringType(), DateType():
            return _cast_match(
                F.trim(value), _DATE_PATTERN, target, dropped="(?:[ T].*)?"
            )
        case NumericType(), FractionalType():
            return _finite_or_null(value.try_cast(target))
        case TimestampType(), DateType():
            epoch_days = F.floor(F.unix_seconds(value) / _SECONDS_PER_DAY)
            return F.date_from_unix_date(epoch_days.cast("int"))
        case BooleanType(), NumericType():
            return F.lit(None).cast(target)
        case _:
            return value.try_cast(target)


def is_truncated(value: Column, source: DataType, target: DataType) -> Column:
    """Check whether ``convert`` succeeds but drops a fractional part or time component."""
    match source, target:
        case StringType(), IntegralType():
            has_remainder = value.rlike(r"\.0*[1-9]")
        case StringType(), DateType():
            has_remainder = F.length(F.trim(value)) > _DATE_LENGTH
        case FractionalType(), IntegralType():
            has_remainder = value % 1 != 0
        case TimestampNTZType(), DateType():
            has_remainder = value != value.cast(target).cast(source)
        case TimestampType(), DateType():
            has_remainder = F.unix_micros(value) % (_SECONDS_PER_DAY * 1_000_000) != 0
        case _:
            return F.lit(False)
    return convert(value, source, target).isNotNull() & has_remainder


def _cast_match(
    text: Column, pattern: str, target: DataType, dropped: str = ""
) -> Column:
    """Extract and cast ``pattern`` if the text fully matches it plus the ``dropped`` suffix."""
    return F.regexp_extract(text, rf"(?s)\A({pattern}){dropped}\z", 1).try_cast(target)


def _finite_or_null(number: Column) -> Column:
    # Spark orders NaN above infinity, so this one comparison rules out both.
    return F.when(F.abs(number) < float("inf"), number)
