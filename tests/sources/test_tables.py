import pytest

from tests.support.tables import STOP_WORDS
from topicloom.sources import tables


def test_stop_words_load_from_table_or_fall_back_to_spark_defaults(spark, corpus_data):
    assert set(tables.Tables(spark, corpus_data).stop_words()) == set(STOP_WORDS)
    assert {"the", "and", "ourselves"} < set(tables.load_stop_words(spark, None))


def test_stop_words_over_limit_raise_instead_of_truncating(
    spark, monkeypatch, corpus_data
):
    monkeypatch.setattr(tables, "MAX_STOP_WORDS", len(STOP_WORDS) - 1)
    with pytest.raises(ValueError, match="stop words"):
        tables.Tables(spark, corpus_data).stop_words()
