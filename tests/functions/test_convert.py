from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import DataType

from tests.support.compare import evaluate_expression
from topicloom.functions.convert import convert, is_truncated, parse_field

LEAP_DAY = date(2020, 2, 29)
FAILED_CONVERSION = (None, False)

# (source type, target type) -> {input value: (expected result, whether it was truncated)}
CONVERSION_CASES = {
    ("string", "int"): {
        " +7 ": (7, False),
        "7.00": (7, False),
        "-7.9": (-7, True),
        "2147483647.5": (2**31 - 1, True),
        **dict.fromkeys(
            ["2147483648", "1e3", ".5", "7.", "\t7", "7\n", "٧", "", None],
            FAILED_CONVERSION,
        ),
    },
    ("string", "float"): {
        " -2.5": (-2.5, False),
        **dict.fromkeys(["NaN", "Infinity", "1e3", "1f", "9" * 50], FAILED_CONVERSION),
    },
    ("string", "date"): {
        " 2020-02-29 ": (LEAP_DAY, False),
        "2020-02-29T23:59:59-12:00": (LEAP_DAY, True),
        **dict.fromkeys(
            ["2021-02-29", "2020-2-29", "2020-02", "29-02-2020", "2020-02-29Z"],
            FAILED_CONVERSION,
        ),
    },
    ("double", "int"): {
        3.0: (3, False),
        -0.5: (0, True),
        **dict.fromkeys([2.0**31, float("nan"), float("-inf")], FAILED_CONVERSION),
    },
    ("double", "float"): {0.5: (0.5, False), 1e300: FAILED_CONVERSION},
    ("bigint", "int"): {-(2**31): (-(2**31), False), 2**32 + 1: FAILED_CONVERSION},
    ("boolean", "int"): {True: FAILED_CONVERSION},
    ("boolean", "string"): {True: ("true", False)},
    ("timestamp_ntz", "date"): {
        datetime(2020, 2, 29): (LEAP_DAY, False),
        datetime(2020, 2, 29, 23, 59): (LEAP_DAY, True),
    },
    ("timestamp", "date"): {
        datetime(2020, 2, 29, tzinfo=UTC): (LEAP_DAY, False),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): (date(1969, 12, 31), True),
    },
}

PARSE_FIELD_CASES = {
    "string": {" a ": " a ", "NULL": "NULL", "": None},
    "int": {"+7": 7, "007": 7, " 7": None, "7.0": None, "2147483648": None},
    "date": {
        "2020-02-29": LEAP_DAY,
        "2020-02-29 08:15:00.5": LEAP_DAY,
        "2020-02-29T08:15:00": None,
        "2020-02-29 noon": None,
        "2020-02-30": None,
    },
}


@pytest.mark.parametrize(
    ("ansi", "zone"), [("true", "UTC"), ("false", "Pacific/Kiritimati")]
)
@pytest.mark.parametrize(("source", "target"), CONVERSION_CASES)
def test_conversion_is_independent_of_ansi_mode_and_time_zone(
    spark, configure, source, target, ansi, zone
):
    configure({"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone})
    cases = CONVERSION_CASES[source, target]
    types = [*map(DataType.fromDDL, (source, target))]
    results = evaluate_expression(
        spark, lambda value: convert(value, *types), cases, source
    )
    truncation_flags = evaluate_expression(
        spark, lambda value: is_truncated(value, *types), cases, source
    )
    assert list(zip(results, truncation_flags, strict=True)) == list(cases.values())


@pytest.mark.parametrize("target", PARSE_FIELD_CASES)
def test_export_fields_are_parsed_strictly(spark, target):
    cases = PARSE_FIELD_CASES[target]
    data_type = DataType.fromDDL(target)
    assert evaluate_expression(
        spark, lambda text: parse_field(text, data_type), cases
    ) == list(cases.values())
