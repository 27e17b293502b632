import random

from pyspark.sql import functions as F

from tests.support.compare import evaluate_expression
from topicloom.functions.delimited import split_record, unquote


def values_of(record):
    return F.transform(split_record(record), unquote)


def quoted(value):
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


def test_quoted_values_round_trip(spark):
    rng = random.Random(0)
    rows = [
        [
            "".join(rng.choices('a,"\\\n\r é', k=rng.randint(0, 6)))
            for _ in range(num_fields)
        ]
        for num_fields in rng.choices(range(1, 6), k=2_000)
    ] + [['\\"' * 50_000]]
    records = [",".join(map(quoted, row)) for row in rows]
    assert evaluate_expression(spark, values_of, records) == rows


def test_unquoted_and_malformed_fields_are_parsed_as_plain_text(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        r"c:\dir\\,x": [r"c:\dir\\", "x"],
        r'"c:\dir"': [r"c:\dir"],
        '"open,b': ['"open', "b"],
        '"': ['"'],
    }
    assert evaluate_expression(spark, values_of, cases) == list(cases.values())
