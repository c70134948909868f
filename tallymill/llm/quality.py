"""Text quality classifier based on compressed size under per-class Zstandard dictionaries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.documents import document_id, text_bytes
from tallymill.session import ship_package

_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Zstandard's frame overhead per compressed window, and its minimum number of training samples.
_FRAME_BYTES = 9
_MIN_SAMPLES = 8


@dataclass(frozen=True)
class CompressionDictionaries:
    """Compression dictionaries for bad and good text, and the window size in bytes.

    Each window is compressed independently, because back-references within a long text would
    otherwise outweigh the dictionaries. Small dictionaries avoid overfitting to individual texts.
    """

    bad: bytes
    good: bytes
    window: int

    @classmethod
    def train(
        cls, texts: np.ndarray, is_good: np.ndarray, max_bytes: int, window_bytes: int
    ):
        """Train one dictionary of at most ``max_bytes`` bytes per class."""
        bad, good = (
            _train_dictionary(texts[is_good == label], max_bytes, window_bytes)
            for label in (False, True)
        )
        return cls(bad, good, window_bytes)

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's margin and minimum compressed size, normalized by its byte length.

        The margin is the compressed size under the bad dictionary minus that under the good one.
        Both features are zero for an empty text.
        """
        compressors = _create_compressor(self.bad), _create_compressor(self.good)

        def compute_ratios(text: bytes) -> list[float]:
            windows = _windows(text, self.window)
            overhead = _FRAME_BYTES * len(windows)
            compressed_sizes = [
                sum(map(len, map(compress, windows))) for compress in compressors
            ]
            return [(size - overhead) / len(text) for size in compressed_sizes]

        bad, good = np.reshape(
            [compute_ratios(text) if text else [0.0, 0.0] for text in texts], (-1, 2)
        ).T
        return np.column_stack([bad - good, np.minimum(bad, good)])


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and a logistic model that maps their margin to a probability.

    Repetitive text compresses equally well under both dictionaries, making its margin
    uninformative, so compressed size is a second feature. ``curve`` holds the two coefficients
    and the intercept.
    """

    dictionaries: CompressionDictionaries
    curve: tuple[float, float, float]

    def score(self) -> Column:
        """Return the probability that ``text`` is good. Empty text scores like pure repetition."""
        ship_package(SparkSession.active())

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = self.dictionaries.measure(texts.to_numpy(zero_copy_only=False))
            return pa.array(_logistic(features @ self.curve[:2] + self.curve[2]))

        return quality_score(text_bytes())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving duplicates and all columns."""
        return docs.filter(self.score() >= threshold)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 8 * 2**20,
    dictionary_bytes: int = 8 * 2**10,
    window_bytes: int = 512,
) -> QualityModel:
    """Train on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Each class contributes a deterministic sample of at most ``sample_rows`` untruncated texts and
    ``sample_bytes`` bytes. The logistic model is fitted on out-of-fold features, with classes
    reweighted to match the full label distribution. Other label values, null ids and ids with
    conflicting labels are ignored. If either class is missing from the sample, every text scores
    the smoothed proportion of good labels, which is 0.5 when there are no labels.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select(document_id(), (F.col("quality") == 1).alias("is_good"))
        .groupBy("doc_id")
        .agg(
            F.bool_and("is_good").alias("is_good"),
            F.bool_or("is_good").alias("ever_good"),
        )
        .filter("is_good = ever_good")
        .join(docs.select(document_id()), "doc_id", "left_semi")
    )
    class_counts = {False: 0, True: 0} | dict(
        valid_labels.groupBy("is_good").count().collect()
    )
    prior_log_odds = float(np.log((class_counts[True] + 1) / (class_counts[False] + 1)))
    texts, is_good = _sample_training_data(
        docs, valid_labels, sample_rows, sample_bytes
    )
    dictionaries = CompressionDictionaries.train(
        texts, is_good, dictionary_bytes, window_bytes
    )
    if is_good.all() or not is_good.any():
        return QualityModel(dictionaries, (0.0, 0.0, prior_log_odds))

    features = np.zeros((len(texts), 2))
    for fold in range(_FOLDS):
        held_out = np.arange(len(texts)) % _FOLDS == fold
        fold_dicts = CompressionDictionaries.train(
            texts[~held_out], is_good[~held_out], dictionary_bytes, window_bytes
        )
        features[held_out] = fold_dicts.measure(texts[held_out])
    weights = np.where(
        is_good,
        class_counts[True] / is_good.sum(),
        class_counts[False] / (~is_good).sum(),
    )
    return QualityModel(
        dictionaries, _fit_platt_scaling(features, is_good, weights / weights.mean())
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, ...]:
    id_hash = F.xxhash64("doc_id")
    bad, good = (
        labels.filter(F.col("is_good") == label).orderBy(id_hash)
        for label in (False, True)
    )
    sampled_labels = bad.limit(max_rows).union(good.limit(max_rows))
    cumulative_window = (
        Window.partitionBy("is_good")
        .orderBy(id_hash, "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sample = (
        docs.select(document_id(), text_bytes().alias("text"))
        .filter(F.length("text") <= max_bytes)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("place", F.row_number().over(cumulative_window))
        .withColumn("bytes", F.sum(F.length("text")).over(cumulative_window))
        .filter((F.col("place") <= max_rows) & (F.col("bytes") <= max_bytes))
        .toArrow()
        .sort_by([("is_good", "ascending"), ("place", "ascending")])
    )
    return sample["text"].to_numpy(), sample["is_good"].to_numpy()


def _windows(text: bytes, window_bytes: int) -> list[bytes]:
    count = max(1, round(len(text) / window_bytes))
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _train_dictionary(
    texts: Sequence[bytes], max_bytes: int, window_bytes: int
) -> bytes:
    samples = [
        window for text in texts if text for window in _windows(text, window_bytes)
    ]
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) <= max_bytes:
        return b"".join(samples)[:max_bytes]
    return zstandard.train_dictionary(
        max_bytes, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _create_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(
    features: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit Platt scaling with Newton's method.

    Label smoothing keeps the coefficients finite when the classes are linearly separable.
    """
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    design_matrix = np.column_stack([features, np.ones(len(features))])

    def log_loss(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(3)
    for _ in range(50):
        probs = _logistic(design_matrix @ coefs)
        hessian = design_matrix.T * (
            weights * probs * (1 - probs)
        ) @ design_matrix + 1e-9 * np.eye(3)
        step = np.linalg.solve(hessian, design_matrix.T @ (weights * (probs - targets)))
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return tuple(coefs.tolist())
