"""Export model weights as DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.model.sharded_model import ShardedTopicModel
from topicloom.model.topic_model import TopicModel
from topicloom.operators.ranking import top_n_per_group

TERM, INTERCEPT = "term", "intercept"


def build_weight_table(spark: SparkSession, model: TopicModel) -> DataFrame:
    """Build a table for external scoring: ``topic, label, kind, term, term_scale, weight``.

    A topic's margin for a text is the weight of its ``intercept`` row plus the sum of
    ``term count * term_scale * weight`` over its ``term`` rows. The topic with the highest margin
    is the prediction, and the softmax of the margins gives the probabilities.
    """
    is_sharded = isinstance(model, ShardedTopicModel)
    weights_df = (
        _sharded_weights(spark, model)
        if is_sharded
        else _pipeline_weights(spark, model)
    )
    return weights_df.filter(~F.col("term_scale").eqNullSafe(0)).select(
        F.get(F.lit(model.labels), F.col("label")).alias("topic"),
        "label",
        F.when(F.col("term").isNull(), INTERCEPT).otherwise(TERM).alias("kind"),
        "term",
        "term_scale",
        "weight",
    )


def get_top_terms_per_topic(weights_df: DataFrame, count: int = 10) -> DataFrame:
    """Return each topic's ``count`` highest-weighted terms from ``build_weight_table`` output."""
    terms_df = weights_df.filter(F.col("kind") == TERM)
    ranked_df = top_n_per_group(terms_df, "topic", [F.desc("weight"), "term"], count)
    return ranked_df.select("topic", "place", "term", "weight")


def _build_term_table(model: TopicModel) -> pa.Table:
    """Return the terms and scales in feature order, with a final null row for the intercepts."""
    return pa.table(
        {
            "term": pa.array([*model.terms, None], pa.string()),
            "term_scale": pa.array([*model.term_scales, None], pa.float64()),
        }
    )


def _pipeline_weights(spark: SparkSession, model: TopicModel) -> DataFrame:
    """Load in-memory weights into Spark as one array per term, then explode them by label."""
    term_weights = pa.array(
        list(_get_coefficient_matrix(model).T), pa.list_(pa.float64())
    )
    terms_df = spark.createDataFrame(
        _build_term_table(model).append_column("weights", term_weights)
    )
    return terms_df.select("*", F.posexplode("weights").alias("label", "weight"))


def _sharded_weights(spark: SparkSession, model: ShardedTopicModel) -> DataFrame:
    terms = _build_term_table(model)
    indexed_terms = terms.append_column(
        "term_index", pa.array(range(len(terms)), pa.int32())
    )
    joined_df = model.shard_rows(spark).join(
        F.broadcast(spark.createDataFrame(indexed_terms)), "term_index"
    )
    exploded_df = joined_df.select(
        "*", F.posexplode("weights").alias("column", "weight")
    )
    return exploded_df.withColumn("label", F.col("first_label") + F.col("column"))


def _get_coefficient_matrix(model: TopicModel) -> np.ndarray:
    """Return a matrix with one row per label: the term weights followed by the intercept."""
    classifier = model.classifier
    weights = np.column_stack(
        [classifier.coefficientMatrix.toArray(), classifier.interceptVector.toArray()]
    )
    # An imported binary model stores only the second label's coefficients relative to the first.
    return np.pad(weights, [(len(model.labels) - len(weights), 0), (0, 0)])
