"""Tokens, vocabulary and TF-IDF features."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import drop_stop_words, model_text, tokenize
from topicloom.operators import term_stats
from topicloom.operators.distribution import repartition_if_needed
from topicloom.operators.examples import to_documents
from topicloom.operators.features import fit_vocabulary, tf_idf
from topicloom.operators.posts import collapse_duplicate_posts, with_body
from topicloom.operators.prepare import training_questions
from topicloom.plans.preparation import (
    load_vocabulary,
    save_vocabulary,
    staged_examples,
    staged_vocabulary,
)
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.tables import Tables, resolve_table_path


def post_tokens(spark: SparkSession, data: str) -> DataFrame:
    """Return the tokens of each post's cleaned text, with and without stop words."""
    tables = Tables(spark, data)
    return (
        collapse_duplicate_posts(
            with_body(repartition_if_needed(tables.posts())), "body"
        )
        .select("id", tokenize(model_text("body")).alias("tokens"))
        .withColumn("filtered", drop_stop_words("tokens", tables.stop_words()))
    )


def term_vocabulary(spark: SparkSession, data: str) -> DataFrame:
    """Return the 65,536 most frequent terms in the training rows, indexed from 0."""
    return _vocabulary(spark, data).select("term", "term_count", "term_index")


def term_idf(spark: SparkSession, data: str) -> DataFrame:
    """Return each vocabulary term's document frequency and IDF (0 if in under five documents)."""
    return _vocabulary(spark, data).select("term", "doc_freq", "idf")


def question_tf_idf(spark: SparkSession, data: str) -> DataFrame:
    """Compute the frequency and TF-IDF of each vocabulary term in each training question."""
    examples = staged_examples(spark, data)
    stop_words = Tables(spark, data).stop_words()
    vocabulary = fit_vocabulary(to_documents(examples), stop_words)
    return tf_idf(examples.select("id", "text"), vocabulary, stop_words)


def daily_tf_idf(spark: SparkSession, data: str) -> DataFrame:
    """Compute TF-IDF features for delivered posts using a saved and reloaded vocabulary."""
    tables = Tables(spark, data)
    vocabulary_path = new_scratch_path(spark, "vocabulary")
    save_vocabulary(
        spark, data, vocabulary_path, stop_words=resolve_table_path(data, "stop_words")
    )
    delivered_posts = with_body(repartition_if_needed(tables.deliveries()))
    texts = delivered_posts.select("row_id", model_text("body").alias("text"))
    return tf_idf(texts, load_vocabulary(spark, vocabulary_path), tables.stop_words())


def vocabulary_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report out-of-vocabulary term counts per delivery date."""
    tables = Tables(spark, data)
    return term_stats.vocabulary_coverage(
        repartition_if_needed(tables.deliveries()),
        _vocabulary(spark, data),
        tables.stop_words(),
    )


def top_terms_per_tag(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten terms by total TF-IDF across each tag's questions."""
    return term_stats.top_terms_per_tag(
        _questions(Tables(spark, data)), _vocabulary(spark, data)
    )


def approx_vocabulary_size(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct term counts per tag and overall, to help choose a vocabulary size."""
    tables = Tables(spark, data)
    return term_stats.estimate_vocabulary_size(_questions(tables), tables.stop_words())


def approx_frequent_terms(spark: SparkSession, data: str) -> DataFrame:
    """Return stop word candidates: terms that make up at least 0.1% of the corpus."""
    tables = Tables(spark, data)
    return term_stats.frequent_terms(
        repartition_if_needed(tables.posts()), tables.stop_words()
    )


def approx_length_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of terms per post, for each post type."""
    tables = Tables(spark, data)
    return term_stats.length_quantiles(
        repartition_if_needed(tables.posts()), tables.post_types(), tables.stop_words()
    )


def _questions(tables: Tables) -> DataFrame:
    return training_questions(
        repartition_if_needed(tables.posts()), tables.post_types()
    )


def _vocabulary(spark: SparkSession, data: str) -> DataFrame:
    return staged_vocabulary(spark, data, resolve_table_path(data, "stop_words"))
