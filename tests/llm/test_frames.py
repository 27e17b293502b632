from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from topicloom.llm import frames
from topicloom.sources.literal import create_literal_df


def test_hot_keys_are_limited_to_largest_groups(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_HOT_GROUPS", 12)
    group_sizes = [(bytes([n]), frames.HOT_GROUP_ROWS + n) for n in range(20)]
    groups_df = create_literal_df(spark, "digest binary, count long", group_sizes)
    assert (
        collect_sorted_rows(
            groups_df.filter(frames.is_hot_key(groups_df, F.col("digest")))
        )
        == group_sizes[8:]
    )
    small_groups_df = groups_df.filter(F.col("count") <= frames.HOT_GROUP_ROWS)
    assert groups_df.filter(
        frames.is_hot_key(small_groups_df, F.col("digest"))
    ).isEmpty()


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [*[(1, "copy")] * 1_000, (2, "b"), (2, "c"), (2, "a"), (3, "alone")]
    docs = create_literal_df(spark, "doc_id long, text string", rows)
    assert collect_sorted_rows(frames.deduplicate_by_id(docs)) == [
        (1, "copy"),
        (2, "c"),
        (3, "alone"),
    ]
