"""Document language identification with a byte-level convolutional network.

The network is trained on a bounded sample of windows from labelled texts. At inference time, the
full text is split into windows and their probabilities are averaged, weighted by window length.
"""

import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.draws import deterministic_uniform
from topicloom.llm import byte_cnn
from topicloom.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from topicloom.llm.byte_cnn import PAD_BYTE, ByteCnn
from topicloom.llm.frames import select_id_and_text, sanitize_text
from topicloom.llm.tasks import Columns, map_text_batches
from topicloom.llm.words import utf8_bytes
from topicloom.sources.literal import create_literal_df
from topicloom.sources.storage import Storage

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    ``sample_windows`` caps the sample size, which bounds training memory at ``sample_windows``
    times ``window_bytes``. Each language gets an equal share of the sample.
    """

    sample_windows: int = 65_536
    window_bytes: int = 64
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 600
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``network`` is None if there was no training data."""

    languages: list[str]
    window_bytes: int
    network: ByteCnn | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        weights = self.network and {
            k: v.tolist() for k, v in self.network.weights.items()
        }
        Storage(spark, path).write_text(
            path, json.dumps(vars(self) | {"network": weights})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        state = json.loads(Storage(spark, path).read_text(path))
        if weights := state["network"]:
            state["network"] = ByteCnn(
                **{k: np.array(v, np.float32) for k, v in weights.items()}
            )
        return cls(**state)

    def identify(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for each row's full text, without a shuffle.

        ``score`` is the predicted language's mean probability; ties are broken alphabetically.
        Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model
        has no languages. Null and duplicate ids pass through.
        """

        def predict_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            languages, scores = self.predict(batch["text"])
            yield {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

        schema = "doc_id long, lang_pred string, score double"
        return map_text_batches(
            select_id_and_text(docs, id_col, text_col), predict_batch, schema
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
        *,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows classified as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all of the model's languages. Rows are returned unchanged, and
        texts with an undetermined language are always dropped.
        """
        allowed = [
            name for name in self.languages if languages is None or name in languages
        ]

        def filter_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            predicted, scores = self.predict(batch["text"])
            mask = (
                np.isin(predicted, allowed)
                & (predicted != UNDETERMINED)
                & (scores >= min_score)
            )
            yield {"row": batch["row"].filter(mask)}

        rows = docs.select(
            F.struct("*").alias("row"), sanitize_text(docs[text_col]).alias("text")
        )
        return map_text_batches(
            rows, filter_batch, rows.select("row").schema.toNullable().toDDL()
        ).select("row.*")

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        if self.network is None:
            return labels.repeat(len(texts)), np.zeros(len(texts))
        windows, sizes, offsets = _split_into_windows(
            *utf8_bytes(texts), self.window_bytes
        )
        weighted_probs = (
            self.network.probabilities(windows) * np.maximum(sizes, 1)[:, None]
        )
        totals = np.add.reduceat(weighted_probs, offsets[:-1])
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, totals.argmax(axis=1), -1)
        return labels[best_idx], has_letter * totals.max(axis=1) / totals.sum(axis=1)


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    *,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows that contain at least one letter. Training is deterministic."""
    labelled_df = docs.select(
        docs[label_col].cast("string").alias("label"),
        sanitize_text(docs[text_col]).alias("text"),
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    sample = _sample_windows(labelled_df, settings)
    if not len(sample):
        return LanguageModel([], settings.window_bytes, None)

    languages, labels = np.unique(
        np.array(sample["label"], object), return_inverse=True
    )
    raw_windows = sample["window"].to_pylist()
    data = np.frombuffer(b"".join(raw_windows), np.uint8)
    offsets = lengths_to_offsets([*map(len, raw_windows)])
    windows, _, _ = _split_into_windows(data, offsets, settings.window_bytes)
    rng = np.random.default_rng(settings.seed)
    architecture = (
        settings.filter_widths,
        settings.filters_per_width,
        settings.embedding_size,
    )
    network = ByteCnn.at_random(len(languages), *architecture, rng)
    byte_cnn.train(network, windows, labels, settings.steps, rng)
    return LanguageModel(languages.tolist(), settings.window_bytes, network)


def _sample_windows(labelled_df: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Sample ``label, window`` rows from across the full texts, stratified by label.

    Duplicate texts get the same random draws.
    """
    width = settings.window_bytes
    limit = settings.sample_windows
    size = F.octet_length("text")
    window_counts = (
        labelled_df.groupBy("label").agg(F.sum(F.ceil(size / width))).take(limit + 1)
    )
    if len(window_counts) > limit:
        raise ValueError(f"A sample of {limit:,} windows can't cover all labels")
    fractions = create_literal_df(
        labelled_df.sparkSession,
        "label string, share double",
        [
            (label, limit / len(window_counts) / num_windows)
            for label, num_windows in window_counts
        ],
    )
    starts = labelled_df.join(F.broadcast(fractions), "label").withColumn(
        "key", F.xxhash64("text")
    )
    starts = starts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), size, F.lit(width)))
    )
    draw = deterministic_uniform(settings.seed, "key", "start") / F.col("share")
    window = F.substr(F.col("text").cast("binary"), "start", F.lit(width))
    sampled_df = starts.filter(draw < 1).select(
        draw.alias("draw"), "label", window.alias("window")
    )
    return sampled_df.distinct().orderBy("draw", "label").limit(limit).toArrow()


def _split_into_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows (at least one per text), their unpadded sizes and per-text offsets."""
    counts = np.maximum(-(-np.diff(offsets) // width), 1)
    text_indices = lengths_to_run_ids(counts)
    starts = offsets[text_indices] + width * concat_ranges(0, counts)
    sizes = np.minimum(offsets[text_indices + 1] - starts, width)
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    last = lengths_to_offsets(counts)[1:] - 1
    windows[last] = np.where(
        np.arange(width) < sizes[last, None], windows[last], PAD_BYTE
    )
    return windows, sizes, lengths_to_offsets(counts)
