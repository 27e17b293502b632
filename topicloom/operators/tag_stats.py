"""Statistics on author-assigned question tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import format_month
from topicloom.functions.tags import distinct_tags
from topicloom.operators.distribution import collapse_duplicates
from topicloom.operators.posts import deduplicate_posts
from topicloom.operators.prepare import explode_tags
from topicloom.operators.ranking import top_n_per_group, with_totals
from topicloom.operators.topic_stats import topic_counts


def tag_counts(questions: DataFrame) -> DataFrame:
    """Count tag occurrences, including duplicates, using the report schema ``topic, qty``."""
    return topic_counts(explode_tags(questions).select(F.col("tag").alias("topic")))


def questions_per_tag(distinct_questions: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``questions`` by ``group_cols`` and ``tag``. Expects one row per question."""
    exploded = distinct_questions.select(*group_cols, _explode_distinct_tags())
    return exploded.groupBy(*group_cols, "tag").agg(F.count("*").alias("questions"))


def monthly_tag_shares(questions: DataFrame) -> DataFrame:
    """Compute the share of questions with each tag, per creation month."""
    with_month = questions.withColumn("creation_month", format_month("creationdate"))
    deduplicated = deduplicate_posts(with_month, "creation_month", "tags")
    monthly_totals = with_month.groupBy("creation_month").agg(
        F.count_distinct("id").alias("month_questions")
    )
    return (
        questions_per_tag(deduplicated, "creation_month")
        .join(monthly_totals, "creation_month")
        .withColumn("share", F.col("questions") / F.col("month_questions"))
    )


def tag_cooccurrence(questions: DataFrame) -> DataFrame:
    """Compute the question count and Jaccard similarity for each pair of co-occurring tags.

    Pairs are generated from each question's tag array, once per distinct tag set. This avoids a
    self-join on questions, so the cost of a popular tag stays linear in its row count.
    """
    tag_set = F.sort_array(distinct_tags("tags")).alias("tag_set")
    tag_sets = collapse_duplicates(deduplicate_posts(questions, "tags").select(tag_set))
    exploded = tag_sets.select("*", F.posexplode("tag_set").alias("position", "tag_a"))
    remaining_tags = F.slice("tag_set", F.col("position") + 2, F.size("tag_set"))
    pair_counts = (
        exploded.select("tag_a", F.explode(remaining_tags).alias("tag_b"), "copies")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("copies").alias("together"))
    )
    tag_totals = exploded.groupBy("tag_a").agg(F.sum("copies"))
    union_count = F.col("with_a") + F.col("with_b") - F.col("together")
    return (
        pair_counts.join(tag_totals.toDF("tag_a", "with_a"), "tag_a")
        .join(tag_totals.toDF("tag_b", "with_b"), "tag_b")
        .select(
            "tag_a",
            "tag_b",
            "together",
            (F.col("together") / union_count).alias("overlap"),
        )
    )


def tag_counts_with_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count ``questions`` and their ``answers`` per tag, with the combined total in ``qty``.

    Answers are pre-aggregated per question to avoid join skew from heavily answered questions.
    """
    answer_counts = (
        answers.groupBy("parentid").agg(F.count_distinct("id")).toDF("id", "answers")
    )
    return (
        deduplicate_posts(questions, "tags")
        .join(answer_counts, "id", "left")
        .select(
            _explode_distinct_tags(), F.coalesce("answers", F.lit(0)).alias("answers")
        )
        .groupBy("tag")
        .agg(F.count("*").alias("questions"), F.sum("answers").alias("answers"))
        .withColumn("qty", F.col("questions") + F.col("answers"))
    )


def answer_coverage(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute answered and accepted counts, mean days to first answer and unanswered views per tag.

    Inputs must have one row per post. Answers are pre-aggregated per question before the join.
    """
    first_answers = answers.groupBy(F.col("parentid").alias("id")).agg(
        F.min("creationdate").alias("first_answer"), F.lit(True).alias("is_answered")
    )
    join_keys = ["id", "acceptedanswerid"]
    answer_lookup = answers.select("parentid", "id", F.lit(True)).toDF(
        *join_keys, "is_accepted"
    )
    wait_days = F.date_diff("first_answer", "creationdate")
    is_unanswered = F.col("is_answered").isNull()
    return (
        questions.join(first_answers, "id", "left")
        .join(answer_lookup, join_keys, "left")
        .select("*", _explode_distinct_tags())
        .groupBy("tag")
        .agg(
            F.count("*").alias("questions"),
            F.count("is_answered").alias("answered"),
            F.count("is_accepted").alias("accepted"),
            F.avg(F.when(wait_days >= 0, wait_days)).alias("mean_wait_days"),
            F.sum(F.when(is_unanswered, F.col("viewcount"))).alias("unanswered_views"),
        )
        .fillna(0, "unanswered_views")
    )


def top_askers(questions: DataFrame, users: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` known users per tag by question count, breaking ties by lowest id."""
    user_questions = deduplicate_posts(questions, "owneruserid", "tags").toDF(
        "id", "user_id", "tags"
    )
    profiles = users.select(F.col("id").alias("user_id"), "displayname", "reputation")
    askers = questions_per_tag(user_questions, "user_id").join(profiles, "user_id")
    ranked = top_n_per_group(askers, "tag", [F.desc("questions"), "user_id"], n)
    return ranked.select(
        "tag", "place", "user_id", "displayname", "reputation", "questions"
    )


def tag_drift(train_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compare the tag distribution of the training rows with that of the daily deliveries."""
    is_train = F.col("is_trained")
    counts = (
        train_df.select("tag", F.lit(True).alias("is_trained"))
        .union(daily_df.select("tag", F.lit(False)))
        .groupBy("tag")
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("daily_rows"),
        )
    )
    totals = counts.agg(
        F.sum("train_rows").alias("train"), F.sum("daily_rows").alias("daily")
    )
    status = (
        F.when(F.col("train_rows") == 0, "new")
        .when(F.col("daily_rows") == 0, "absent")
        .otherwise("known")
    )
    return with_totals(counts, totals).select(
        *counts.columns,
        F.coalesce(F.try_divide("train_rows", "train"), F.lit(0.0)).alias(
            "train_share"
        ),
        F.coalesce(F.try_divide("daily_rows", "daily"), F.lit(0.0)).alias(
            "daily_share"
        ),
        status.alias("status"),
    )


def _explode_distinct_tags() -> Column:
    return F.explode(distinct_tags("tags")).alias("tag")
