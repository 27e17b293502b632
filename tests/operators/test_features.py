import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer

from tests.support.compare import collect_sorted_rows
from tests.support.tables import STOP_WORDS
from topicloom.operators.distribution import collapse_duplicates
from topicloom.operators.features import MAX_VOCABULARY_SIZE, fit_vocabulary, tf_idf
from topicloom.plans.preparation import staged_training_rows
from topicloom.sources.literal import create_literal_df


def documents(spark, *texts_with_copies):
    return create_literal_df(spark, "text string, copies int", texts_with_copies)


def test_tf_idf_matches_spark_ml(spark, odd_data):
    training_df = staged_training_rows(spark, odd_data)
    pipeline = Pipeline(
        stages=[
            Tokenizer(inputCol="text", outputCol="tokens"),
            StopWordsRemover(
                inputCol="tokens", outputCol="terms", stopWords=list(STOP_WORDS)
            ),
            CountVectorizer(inputCol="terms", outputCol="counts"),
            IDF(inputCol="counts", outputCol="weights", minDocFreq=5),
        ]
    ).fit(training_df)
    texts_df = training_df.select("id", "text").distinct()
    terms = pipeline.stages[2].vocabulary
    expected = {
        (row.id, terms[index]): row.weights[int(index)]
        for row in pipeline.transform(texts_df).collect()
        for index in row.counts.indices
    }
    features_df = tf_idf(
        texts_df,
        fit_vocabulary(collapse_duplicates(training_df), STOP_WORDS),
        STOP_WORDS,
    )
    assert {
        (row.id, row.term): row.tf_idf for row in features_df.collect()
    } == pytest.approx(expected)


def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_by_term(spark):
    vocabulary_df = fit_vocabulary(
        documents(spark, ("z z z c", 1), ("b _", 2), ("c", 1)), [], 3
    )
    assert collect_sorted_rows(
        vocabulary_df, "term_index", "term", "term_count", "doc_freq"
    ) == [
        (0, "z", 3, 1),
        (1, "_", 2, 2),
        (2, "b", 2, 2),
    ]


def test_idf_counts_documents_without_terms_and_is_zero_for_rare_terms(spark):
    documents_df = documents(spark, ("five", 5), ("four", 4), ("the", 2), ("", 6))
    idf_by_term = dict(
        collect_sorted_rows(fit_vocabulary(documents_df, ["THE", " "]), "term", "idf")
    )
    assert idf_by_term == pytest.approx(
        {"five": math.log(18 / 6), "four": 0, "": math.log(18 / 7)}
    )


@pytest.mark.parametrize("size", [0, MAX_VOCABULARY_SIZE + 1])
def test_rejects_vocabulary_size_of_zero_or_above_broadcast_limit(spark, size):
    with pytest.raises(ValueError, match="vocabulary size"):
        fit_vocabulary(documents(spark, ("a", 1)), [], size)
