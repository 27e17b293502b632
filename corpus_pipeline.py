"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, including any extra ones. The first stage
drops rows with null text. Duplicate rows are kept or dropped together, and rows with a null ID pass
through the three stages keyed on ID. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.decontamination import decontaminate
from topicloom.llm.frames import stage
from topicloom.llm.jaccard_join import drop_near_duplicates
from topicloom.llm.language_id import fit_language_model
from topicloom.llm.line_dedup import dedup_lines
from topicloom.llm.queries import build_sequence_layout
from topicloom.operators.distribution import repartition_if_needed
from topicloom.sources.tables import Tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and keep documents written mostly in a known language.

    Unlabelled documents can be kept too. If no text is labelled, no language is recognised.
    """
    return fit_language_model(docs).keep_identified(repartition_if_needed(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    metadata = F.struct("*").dropFields("text").alias("others")
    deduped_df = dedup_lines(
        repartition_if_needed(docs).select("doc_id", "text", metadata)
    )
    is_modified = F.size("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("others.n_chars"))
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        [
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(repartition_if_needed(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain an item from the ``benchmark`` table."""
    return decontaminate(
        repartition_if_needed(docs), Tables(spark, sf_dir).read("benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_sequence_layout(repartition_if_needed(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output to Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
