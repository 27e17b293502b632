from pyspark.ml.feature import StringIndexer

from tests.support.compare import collect_sorted_rows
from topicloom.operators.distribution import collapse_duplicates
from topicloom.operators.labels import (
    decode_labels,
    encode_tags,
    filter_top_tags,
    build_label_index,
)
from topicloom.sources.literal import create_literal_df


def create_tags_df(spark, *tags):
    return create_literal_df(spark, "tag string", [(tag,) for tag in tags])


def test_label_index_matches_string_indexer(spark):
    tags_df = create_tags_df(spark, "b", "z", "z", "z", "a", "", "B", "a", "b")
    expected = StringIndexer(inputCol="tag", outputCol="label").fit(tags_df).labels
    assert collect_sorted_rows(build_label_index(tags_df), "label", "tag") == list(
        enumerate(expected)
    )
    assert collect_sorted_rows(
        build_label_index(collapse_duplicates(tags_df)), "label", "tag"
    ) == list(enumerate(expected))


def test_keeps_unseen_tag_with_null_label(spark):
    labels_df = build_label_index(create_tags_df(spark, "seen"))
    decoded_df = decode_labels(
        encode_tags(create_tags_df(spark, "seen", "new"), labels_df), labels_df
    )
    assert collect_sorted_rows(decoded_df) == [("new", None, None), ("seen", 0, "seen")]


def test_filter_top_tags_keeps_all_matching_rows(spark):
    filtered_df = filter_top_tags(create_tags_df(spark, "c", "c", "b", "a"), 2)
    assert collect_sorted_rows(filtered_df) == [("a", 1), ("c", 0), ("c", 0)]
