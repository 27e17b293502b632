"""Descriptive statistics for the terms in posts."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.tags import parse_tags
from topicloom.functions.text import is_term, model_text, extract_terms, tokenize
from topicloom.operators.features import with_idf
from topicloom.operators.posts import with_body, with_type_or_unknown
from topicloom.operators.prepare import explode_tags
from topicloom.operators.ranking import top_n_per_group, with_totals

# 2**14 HyperLogLog registers give a standard error below 1% in at most 16 KB per sketch.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Weights are rounded to this many decimals for ranking, so floating-point noise cannot break ties.
WEIGHT_DECIMALS = 6


def vocabulary_coverage(
    deliveries: DataFrame, vocabulary: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Count rows, terms, out-of-vocabulary terms and featureless rows per delivery date."""
    occurrences = with_body(deliveries).select(
        "row_id",
        F.to_date("delivered_at").alias("delivery_date"),
        F.explode_outer(extract_terms(model_text("body"), stop_words)).alias("term"),
    )
    per_row = (
        with_idf(occurrences, vocabulary, "left")
        .groupBy("delivery_date", "row_id")
        .agg(
            F.count("term").alias("terms"),
            F.count("idf").alias("known"),
            F.count_if(F.col("idf") > 0).alias("weighted"),
        )
    )
    return per_row.groupBy("delivery_date").agg(
        F.count("*").alias("post_rows"),
        F.sum("terms").alias("term_count"),
        F.sum(F.col("terms") - F.col("known")).alias("unknown_terms"),
        F.count_if(F.col("weighted") == 0).alias("featureless_rows"),
    )


def top_terms_per_tag(
    questions: DataFrame, vocabulary: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` terms per tag by total TF-IDF.

    ``questions`` must have ``text`` and ``tags`` columns. Tokens are joined to the vocabulary once
    per question, and only those with a positive IDF are exploded by tag.
    """
    occurrences = questions.withColumn("tag_list", parse_tags("tags")).select(
        "tag_list", F.explode(tokenize("text")).alias("term")
    )
    weights = (
        with_idf(occurrences, vocabulary.filter(F.col("idf") > 0))
        .withColumn("tag", F.explode("tag_list"))
        .groupBy("tag", "term", "idf")
        .agg(F.count("*").alias("term_count"))
        .withColumn("weight", F.col("term_count") * F.col("idf"))
    )
    order_by = [F.round("weight", WEIGHT_DECIMALS).desc(), "term"]
    ranked = top_n_per_group(weights, "tag", order_by, n)
    return ranked.select("tag", "place", "term", "term_count", "weight")


def estimate_vocabulary_size(
    questions: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Estimate the distinct term count per tag and overall, and count the training rows.

    Only one HyperLogLog sketch per task and tag is shuffled. The overall estimate comes from the
    union of the per-tag sketches.
    """
    hashes = F.transform(
        extract_terms("text", stop_words), lambda term: F.xxhash64(term)
    )
    sketches = (
        explode_tags(questions.withColumn("hashes", hashes))
        .select("tag", F.posexplode_outer("hashes").alias("position", "hash"))
        .groupBy("tag")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("row_count"),
            F.hll_sketch_agg("hash", SKETCH_BITS).alias("sketch"),
        )
    )
    overall = sketches.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    all_sketches = sketches.withColumn("scope", F.lit("tag")).unionByName(
        overall.withColumns({"scope": F.lit("all"), "tag": F.lit("")})
    )
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_terms")
    return all_sketches.select("scope", "tag", "row_count", estimate)


def frequent_terms(
    posts: DataFrame, stop_words: Collection[str], min_share: float = 0.001
) -> DataFrame:
    """Return terms that account for at least ``min_share`` of all term occurrences.

    Counts are partially aggregated before the shuffle. This is as fast as a frequent-items
    sketch, avoids a single-task final merge, and makes ``est_count`` exact.
    """
    counts = (
        with_body(posts)
        .select(F.explode(tokenize(model_text("body"))).alias("term"))
        .filter(is_term(F.col("term"), stop_words))
        .groupBy("term")
        .agg(F.count("*").alias("est_count"))
    )
    return (
        with_totals(counts, counts.agg(F.sum("est_count").alias("occurrences")))
        .filter(F.col("est_count") / F.col("occurrences") >= min_share)
        .select("term", "est_count")
    )


def length_quantiles(
    posts: DataFrame,
    post_types: DataFrame,
    stop_words: Collection[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of the body's term count for each post type."""
    length = F.array_size(extract_terms(model_text("body"), stop_words))
    quantiles = F.percentile_approx(
        length, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    per_type = (
        with_type_or_unknown(with_body(posts), post_types)
        .groupBy("type")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded = per_type.select(
        "*", F.explode(percentile_map).alias("pct", "term_count")
    )
    return exploded.select("type", "pct", "row_count", "term_count")
