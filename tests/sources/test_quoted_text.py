import random
from pathlib import Path

from pyspark.sql.types import StructType

from tests.support.compare import collect_sorted_rows
from tests.support.odd_rows import FREE_TEXTS
from tests.support.tables import day
from topicloom.sources import quoted_text
from topicloom.sources.literal import create_literal_df
from topicloom.sources.quoted_text import read_quoted_text, write_quoted_text

COLUMNS = "id bigint, name string, joined date"


def test_writes_header_and_quotes_all_values(spark, at):
    df = create_literal_df(spark, COLUMNS, [(1, 'a\\b "c"', day(9)), (2, None, None)])
    write_quoted_text(df.coalesce(1), at("table"))
    (file,) = Path(at("table")).rglob("*.txt")
    assert file.read_text().splitlines() == [
        '"id","name","joined"',
        r'"1","a\\b \"c\"","2024-03-09"',
        '"2","",""',
    ]


def test_round_trip_preserves_text_except_empty_strings(spark, at):
    rng = random.Random(0)
    texts = FREE_TEXTS + [
        "".join(rng.choices('a,"\\\n\r\t #\0é', k=rng.randint(1, 6)))
        for _ in range(3_000)
    ]
    rows = [(n, text, text) for n, text in enumerate(texts)]
    df = create_literal_df(spark, "id bigint, inner string, last string", rows)
    write_quoted_text(df, at("table"))
    expected = [(n, text or None, text or None) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(read_quoted_text(spark, at("table"), df.schema)) == expected
    )


def test_malformed_field_becomes_null_without_dropping_row(spark, at):
    # These records are deliberately malformed.
    lines = [
        "Id,Name,Joined",
        "1,plain,2024-03-09 10:00:00",
        "x,bad id,2024-02-30",
        "3",
        "4,a,,b",
    ]
    Path(at("users.csv")).write_bytes("\r\n".join(lines).encode())
    assert collect_sorted_rows(
        read_quoted_text(spark, at("users.csv"), StructType.fromDDL(COLUMNS))
    ) == [
        (None, "bad id", None),
        (1, "plain", day(9)),
        (3, None, None),
        (4, "a", None),
    ]


def test_large_table_is_split_into_files_for_parallel_reads(spark, monkeypatch, at):
    monkeypatch.setattr(quoted_text, "MAX_ROWS_PER_FILE", 4)
    df = spark.range(10, numPartitions=1)
    write_quoted_text(df, at("table"))
    assert len(list(Path(at("table")).rglob("*.txt"))) == 3
    assert collect_sorted_rows(
        read_quoted_text(spark, at("table"), df.schema)
    ) == collect_sorted_rows(df)
