"""Build training examples, storing each question's text only once.

An example is ``id, text, labels``. Its labels are its distinct tags, each with its training row
count in ``copies``. Text is therefore cleaned, tokenized, vectorized and scored once per question,
and duplicates add no work and can't cause skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.tags import parse_tags
from topicloom.functions.text import clean_text, model_text
from topicloom.operators.distribution import collapse_duplicates
from topicloom.operators.posts import collapse_duplicate_posts


def examples_from_questions(
    questions: DataFrame, count_repeats: bool = True
) -> DataFrame:
    """Build examples from questions that have a ``body`` and ``tags``.

    Rows with the same id are duplicates. If ``count_repeats`` is false, they are counted once.
    """
    tags = F.col("tags")
    row_count = F.col("copies") if count_repeats else F.lit(1).cast("long")

    def build_label(tag: Column) -> Column:
        occurrences = F.size(tags) - F.size(F.array_remove(tags, tag))
        return F.struct(tag.alias("tag"), (occurrences * row_count).alias("copies"))

    deduplicated_df = collapse_duplicate_posts(questions, "body", "tags").withColumn(
        "tags", parse_tags(tags)
    )
    labels = F.transform(F.sort_array(F.array_distinct(tags)), build_label)
    return deduplicated_df.select(
        "id", model_text("body").alias("text"), labels.alias("labels")
    )


def examples_from_checkpoint(df: DataFrame) -> DataFrame:
    """Build examples from markup-free ``id, text, tag`` rows. Assumes one text per post."""
    valid_df = df.filter(F.col("text").isNotNull())
    labels = F.sort_array(F.collect_list(F.struct("tag", "copies"))).alias("labels")
    labels_df = (
        collapse_duplicates(valid_df.select("id", "tag")).groupBy("id").agg(labels)
    )
    # A question's rows are co-located, so its text is deduplicated before the shuffle.
    texts_df = valid_df.select("id", "text").dropDuplicates(["id"])
    return texts_df.join(labels_df, "id").withColumn("text", clean_text("text"))


def explode_labels(examples: DataFrame) -> DataFrame:
    """Explode ``labels`` into one row per ``tag``, with its ``copies``."""
    return examples.select("*", F.inline("labels")).drop("labels")


def to_documents(examples: DataFrame) -> DataFrame:
    """Return each example's ``text`` with its total training row count in ``copies``."""
    row_count = F.aggregate(
        "labels.copies", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return examples.select("text", row_count.alias("copies"))


def update_label_counts(count_fn: Callable[[Column, Column], Column]) -> Column:
    """Set each label's ``copies`` to ``count_fn(tag, copies)``, keeping only positive counts."""

    def update_count(label: Column) -> Column:
        return label.withField("copies", count_fn(label["tag"], label["copies"]))

    return F.filter(
        F.transform("labels", update_count), lambda label: label["copies"] > 0
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    """Return the examples that have at least one label."""
    return examples.filter(F.size("labels") > 0)
