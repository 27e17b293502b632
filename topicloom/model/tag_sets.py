"""A multi-label classifier that predicts all of a question's tags rather than a single topic.

Each tag is fitted independently. A term's weight for a tag is the squared increase in the tag's
probability when the term is present. The model is a pair of tables, and training and prediction
use joins and aggregations, so it scales to any number of tags without loading them in one process.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.functions.text import tokenize
from topicloom.operators.examples import to_documents, explode_labels
from topicloom.operators.features import fit_vocabulary, with_idf
from topicloom.operators.ranking import top_n_per_group
from topicloom.session import get_shuffle_partitions
from topicloom.sources.parquet import add_parquet_files, read_lookup
from topicloom.sources.scratch import materialize
from topicloom.sources.storage import join
from topicloom.sources.versions import VersionedFolder

# Smoothing pseudo-count of average questions added to each term, which down-weights rare terms.
PRIOR_QUESTIONS = 5
# Maximum number of term weights kept per tag.
TERMS_PER_TAG = 200
# A tag is predicted if its score is at least this fraction of the question's top score.
MIN_RELATIVE_SCORE = 0.35
# Maximum number of weights to broadcast. Larger models use a shuffle join.
MAX_BROADCAST_WEIGHTS = 2_000_000
# Limits task memory: a task holds a score for each question and every tag matched by its terms.
QUESTIONS_PER_TASK = 2_000

_TABLE_SCHEMAS = {
    "vocabulary": "term string, idf double",
    "weights": "term string, tag string, weight double",
}


@dataclass(frozen=True)
class TagSetModel:
    """A multi-label model: a ``vocabulary`` with IDF values, and ``weights`` by term and tag.

    A tag with no associated terms has a single row in ``weights``, with a null term.
    """

    vocabulary: DataFrame
    weights: DataFrame

    def save(self, folder: str) -> None:
        """Save both tables as a new version in ``folder``."""
        with VersionedFolder(
            self.weights.sparkSession, folder
        ).new_version() as version:
            for name in _TABLE_SCHEMAS:
                add_parquet_files(getattr(self, name), join(version.path, name))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TagSetModel":
        path = VersionedFolder(spark, folder).current().path
        return cls(
            *[
                read_lookup(spark, join(path, name), _TABLE_SCHEMAS[name])
                for name in _TABLE_SCHEMAS
            ]
        )

    def predict(
        self, df: DataFrame, min_relative_score: float = MIN_RELATIVE_SCORE
    ) -> DataFrame:
        """Replace ``text`` with sorted ``predicted_tags``. Other columns must form a unique key."""
        key_cols = [name for name in df.columns if name != "text"]
        # Decimal sums are order-independent, so identical texts get identical tags.
        term_score = (
            (F.col("idf") * F.col("weight")).cast("decimal(8, 6)").alias("evidence")
        )
        joined_df = self.weights.join(self.vocabulary, "term").select(
            "term", "tag", term_score
        )
        term_scores_df = materialize(joined_df, "evidence")
        if term_scores_df.count() <= MAX_BROADCAST_WEIGHTS:
            term_scores_df = F.broadcast(term_scores_df)
        # Repartition the texts by key first to avoid shuffling the far more numerous score rows.
        num_partitions = math.ceil(df.count() / QUESTIONS_PER_TASK)
        scores_df = (
            df.repartition(
                max(num_partitions, get_shuffle_partitions(df.sparkSession)), *key_cols
            )
            .select(*key_cols, F.explode(tokenize("text")).alias("term"))
            .join(term_scores_df, "term", "left")
            .groupBy(*key_cols, "tag")
            .agg(F.sum("evidence").alias("score"))
        )
        score = F.col("score")
        meets_threshold = (score > 0) & (
            score
            >= min_relative_score * F.max(score).over(Window.partitionBy(key_cols))
        )
        predictions_df = scores_df.withColumn(
            "tag", F.when(meets_threshold, F.col("tag"))
        )
        return predictions_df.groupBy(key_cols).agg(
            F.sort_array(F.collect_list("tag")).alias("predicted_tags")
        )


def fit_tag_sets(examples: DataFrame, stop_words: Collection[str]) -> TagSetModel:
    """Fit the vocabulary and the weights of every tag. Each question counts once per tag."""
    terms_df = fit_vocabulary(to_documents(examples), stop_words).select("term", "idf")
    vocabulary_df = materialize(terms_df, "vocabulary")
    doc_terms_df = examples.select(
        "labels", F.explode(F.array_distinct(tokenize("text"))).alias("term")
    )
    weighted_df = with_idf(doc_terms_df, F.broadcast(vocabulary_df)).filter(
        F.col("idf") > 0
    )

    tag_priors_df = (
        explode_labels(examples)
        .groupBy("tag")
        .agg((F.count("*") / examples.count()).alias("share"))
    )
    doc_freq_df = weighted_df.groupBy("term").agg(F.count("*").alias("holders"))
    cooccurrence_df = (
        explode_labels(weighted_df)
        .groupBy("term", "tag")
        .agg(F.count("*").alias("both"))
    )
    excess_count = F.col("both") - F.col("holders") * F.col("share")
    weights_df = (
        cooccurrence_df.join(doc_freq_df, "term")
        .join(tag_priors_df, "tag")
        .filter(excess_count > 0)
        .withColumn(
            "weight", (excess_count / (F.col("holders") + PRIOR_QUESTIONS)) ** 2
        )
    )
    top_terms_df = top_n_per_group(
        weights_df, "tag", [F.desc("weight"), "term"], TERMS_PER_TAG
    )
    tag_weights_df = tag_priors_df.join(top_terms_df, "tag", "left").select(
        "term", "tag", "weight"
    )
    return TagSetModel(vocabulary_df, tag_weights_df)
