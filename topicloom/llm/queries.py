"""Queries that run each corpus operator over a full table from a dataset folder.

``documents`` has ``doc_id, text, lang``, ``embeddings`` has ``vec_id, embedding``, ``pages`` has
``page_id, url, html`` and ``benchmark`` has ``item_id, text``. Models and archives are written to
the application's scratch folder; to keep them, call the operators with your own output paths.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.capture_index import CaptureIndex
from topicloom.llm.decontamination import find_leaks
from topicloom.llm.jaccard_join import jaccard_classes
from topicloom.llm.language_id import fit_language_model
from topicloom.llm.license_scan import scan_licenses
from topicloom.llm.line_dedup import dedup_lines
from topicloom.llm.lm_scoring import fit_ngram_model
from topicloom.llm.packing import pack_pieces
from topicloom.llm.secret_scan import scan_secrets
from topicloom.llm.tokenization import tokenize_into_pieces
from topicloom.llm.top_k import is_valid_vector, top_k_search
from topicloom.llm.warc import write_warc
from topicloom.operators.distribution import repartition_if_needed
from topicloom.sources.scratch import new_scratch_path
from topicloom.sources.tables import Tables

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# The environment variable that points to the tokenizer folder, and the file name within it.
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "word_bpe_49k.json"


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product.

    Vector components are first quantised to integers in units of 1/256.
    """
    vectors = _read_table(spark, sf_dir, "embeddings").filter(
        is_valid_vector(F.col("embedding"))
    )
    quantised_col = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    quantised = vectors.select("vec_id", quantised_col.alias("embedding"))
    return top_k_search(quantised.filter(F.col("vec_id") % 50 == 0), quantised, k=5)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_sequence_layout(_read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, with the matched item and its position."""
    benchmark = Tables(spark, sf_dir).read("benchmark")
    return find_leaks(_read_table(spark, sf_dir, "documents"), benchmark)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a hash of the known-pattern spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(
        _read_table(spark, sf_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find licence text in the documents, with the coverage and position of each match."""
    return scan_licenses(_read_table(spark, sf_dir, "documents"))


def document_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on six of seven folds."""
    docs = _read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    model = fit_ngram_model(
        docs.filter(~is_held_out), new_scratch_path(spark, "ngram-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on four of five folds."""
    docs = _read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    predictions = fit_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the URL index and summarise each record."""
    pages = Tables(spark, sf_dir).read("pages")
    folder = new_scratch_path(spark, "web-archive")
    index = CaptureIndex.build(
        write_warc(pages, f"{folder}/archives"), f"{folder}/index"
    )
    return index.fetch(pages).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 5-gram Jaccard threshold of 0.8."""
    return jaccard_classes(_read_table(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line exactly or differ by only one word."""
    return dedup_lines(_read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def build_sequence_layout(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with their checksum."""
    path = tokenizer_file or os.path.join(
        os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return repartition_if_needed(Tables(spark, folder).read(name))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
