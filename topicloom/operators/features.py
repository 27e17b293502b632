"""Vocabulary, inverse document frequency (IDF) and TF-IDF features as DataFrames.

Each document is a row with a cleaned ``text`` column and a frequency weight in ``copies``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.text import is_term, extract_terms, tokenize
from topicloom.operators.ranking import top_n_rows

# Default vocabulary size, and the minimum document frequency for a term to get an IDF weight.
VOCABULARY_SIZE = 65_536
MIN_DOC_FREQ = 5

# The vocabulary is ranked in a single task and broadcast, so its size has a hard limit.
MAX_VOCABULARY_SIZE = 2**21

# Text is tokenized on spaces, so a space is never a real term. This sentinel is added to every
# document, so its document frequency gives the total document count without a second scan.
ALL_DOCUMENTS_SENTINEL = " "


def term_frequencies(df: DataFrame, terms: Column) -> DataFrame:
    """Return one row per input row and distinct ``term``, with its term frequency in ``tf``.

    Terms are sorted and run-length encoded within each row, which avoids a shuffle.
    """
    sorted_terms = F.col("ordered_terms")
    boundaries = F.col("run_edges")

    def is_boundary(index: Column) -> Column:
        return ~F.get(sorted_terms, index).eqNullSafe(F.get(sorted_terms, index - 1))

    def encode_run(end: Column, run_index: Column) -> Column:
        start = F.get(boundaries, run_index)
        return F.struct(
            F.get(sorted_terms, start).alias("term"), (end - start).alias("tf")
        )

    return (
        df.withColumn("ordered_terms", F.sort_array(terms))
        .withColumn(
            "run_edges",
            F.filter(F.sequence(F.lit(0), F.array_size(sorted_terms)), is_boundary),
        )
        .select(
            *df.columns,
            F.inline(
                F.transform(F.slice(boundaries, 2, F.size(boundaries)), encode_run)
            ),
        )
    )


def term_statistics(documents: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute ``doc_freq`` and ``term_count`` per term, including ``ALL_DOCUMENTS_SENTINEL``.

    Both are additive across batches of documents. Each document's distinct terms are concatenated
    with its full token list so that a single aggregation computes both.
    """
    tokens = F.col("tokens")
    distinct_terms = F.col("different")
    exploded = (
        documents.select("copies", tokenize("text").alias("tokens"))
        .withColumn("different", F.array_union(tokens, F.lit([ALL_DOCUMENTS_SENTINEL])))
        .select("*", F.size(distinct_terms).alias("different_count"))
        .select(
            "*",
            F.posexplode(F.concat(distinct_terms, tokens)).alias("position", "term"),
        )
    )
    is_occurrence = F.col("position") >= F.col("different_count")
    copies = F.col("copies")
    return (
        exploded.filter(
            is_term(F.col("term"), set(stop_words) - {ALL_DOCUMENTS_SENTINEL})
        )
        .groupBy("term")
        .agg(
            F.sum(F.when(is_occurrence, 0).otherwise(copies)).alias("doc_freq"),
            F.sum(F.when(is_occurrence, copies).otherwise(0)).alias("term_count"),
        )
    )


def inverse_document_frequency(
    doc_freq: Column, doc_count: Column, min_doc_freq: int
) -> Column:
    """Return ``ln((doc_count + 1) / (doc_freq + 1))``, or 0 for terms below ``min_doc_freq``."""
    return F.when(
        doc_freq >= min_doc_freq, F.ln((doc_count + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def fit_vocabulary(
    documents: DataFrame,
    stop_words: Collection[str],
    size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Select the ``size`` most frequent terms in a single pass, breaking ties by term.

    Returns the ``term_statistics`` columns plus a zero-based ``term_index``, ``idf`` and the total
    document count in ``documents``. The result is bounded in size and carries a broadcast hint,
    which avoids join skew on frequent terms.
    """
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"The vocabulary size must be from 1 to {MAX_VOCABULARY_SIZE:,}"
        )
    is_not_sentinel = F.col("term") != ALL_DOCUMENTS_SENTINEL
    order_by = [is_not_sentinel, F.desc("term_count"), "term"]
    ranked = top_n_rows(
        term_statistics(documents, stop_words), order_by, size + 1, "term_index", -1
    )
    idf = inverse_document_frequency(
        F.col("doc_freq"), F.col("documents"), min_doc_freq
    )
    return F.broadcast(
        ranked.withColumn(
            "documents", F.first("doc_freq").over(Window.orderBy(*order_by))
        )
        .filter(is_not_sentinel)
        .withColumn("idf", idf)
    )


def with_term_stddev(vocabulary: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``deviation``, the sample standard deviation of each term's per-document count.

    ``documents`` must be the corpus that the vocabulary was fitted on.
    """
    tf, doc_count = F.col("tf"), F.col("documents")
    sum_of_squares = F.sum(F.col("copies").cast("double") * tf * tf)
    variance = F.try_divide(
        sum_of_squares - F.col("term_count") ** 2 / doc_count, doc_count - 1
    )
    return (
        term_frequencies(documents, tokenize("text"))
        .join(vocabulary, "term")
        .groupBy(vocabulary.columns)
        .agg(F.sqrt(variance).alias("deviation"))
    )


def frequent_term_weights(
    term_stats: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return ``term, doc_freq, idf`` from stored statistics for terms meeting ``min_doc_freq``."""
    term, doc_freq = F.col("term"), F.col("doc_freq")
    doc_count = (
        term_stats.filter(term == ALL_DOCUMENTS_SENTINEL).select(doc_freq).scalar()
    )
    return term_stats.filter(
        (term != ALL_DOCUMENTS_SENTINEL) & (doc_freq >= min_doc_freq)
    ).select(
        term,
        doc_freq,
        inverse_document_frequency(doc_freq, doc_count, min_doc_freq).alias("idf"),
    )


def with_idf(df: DataFrame, vocabulary: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``idf`` by joining on ``term``, honouring any broadcast hint on ``vocabulary``."""
    return df.join(vocabulary.select("term", "idf"), "term", how)


def tf_idf(
    documents: DataFrame, vocabulary: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Explode each ``text`` into one row per in-vocabulary ``term``, with ``tf`` and ``tf_idf``."""
    key_cols = [name for name in documents.columns if name != "text"]
    term_freqs = with_idf(
        term_frequencies(documents, extract_terms("text", stop_words)), vocabulary
    )
    return term_freqs.select(
        *key_cols, "term", "tf", (F.col("tf") * F.col("idf")).alias("tf_idf")
    )
