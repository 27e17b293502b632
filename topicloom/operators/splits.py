"""Train/test splitting.

Both strategies add a ``split`` column to the examples and are deterministic given the data and the
seed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.draws import sample_copy_count, deterministic_uniform
from topicloom.operators.examples import filter_labelled, update_label_counts

TRAIN, TEST = "train", "test"

# Default holdout fraction and sampling seed.
TEST_FRACTION = 0.1
SEED = 20200819


def split_by_post(
    examples: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split by question so that no question leaks between the training and test sets.

    A question's assignment is stable when other posts are added.
    """
    is_test = deterministic_uniform(seed, F.col("id").cast("long")) < share
    return examples.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def split_by_row(
    examples: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split by individual training row. The same question may appear in both splits."""

    def sample_test_count(tag: Column, copies: Column) -> Column:
        return sample_copy_count(
            copies, share, deterministic_uniform(seed, F.col("id").cast("long"), tag)
        )

    train_labels = update_label_counts(
        lambda tag, copies: copies - sample_test_count(tag, copies)
    )
    splits = F.explode(
        F.create_map(
            F.lit(TRAIN),
            train_labels,
            F.lit(TEST),
            update_label_counts(sample_test_count),
        )
    )
    return filter_labelled(
        examples.select("id", "text", splits.alias("split", "labels"))
    )


def select_split(examples: DataFrame, split_name: str) -> DataFrame:
    """Return the examples in the given split."""
    return examples.filter(F.col("split") == split_name)
