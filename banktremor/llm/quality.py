"""Compression-based quality classification: a text compresses better with the dictionary of the class it resembles.

Zstandard dictionaries are trained on texts labelled good and bad. Each text is compressed with both, and the size
difference, normalised by the text's size, is converted to a probability by Platt scaling. Repetitive text compresses
well regardless of the dictionary, so calibration uses the compression ratio as a second feature.
Scoring is a single narrow transformation; only the size-bounded dictionaries are sent to the executors.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.llm.frames import expand_struct
from banktremor.llm.samples import sample_labelled_texts
from banktremor.llm.texts import apply_text_udf, utf8_bytes
from banktremor.models.descent import NewtonSearch, log_loss, sigmoid

WINDOW_BYTES = 2048
COMPRESSION_LEVEL = 3

# Smooth the features of short texts by assuming this many extra bytes, which both dictionaries compress by half.
PRIOR_BYTES = 128

_MIN_DICTIONARY_BYTES = 1 << 10

LabelledSample = Sequence[tuple[bytes, int]]


@dataclass(frozen=True)
class CompressionClassifier:
    """Fitted model: the (bad, good) dictionaries, the prior log odds of a good label, and the calibration weights."""

    dictionaries: tuple[bytes, ...]
    base_log_odds: float
    intercept: float
    difference_weight: float
    ratio_weight: float


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    sample_rows: int = 8_000,
    sample_bytes: int = 32 << 20,
    dictionary_bytes: int = 512 << 10,
    id_col: str = "doc_id",
    text: str = "text",
) -> CompressionClassifier:
    """Fit on a uniform sample of labelled texts, capped at ``sample_rows`` and ``sample_bytes``. Label 1 means good.

    Half of each class trains its dictionary, and the other half calibrates the score. If a class is missing,
    every text is scored with the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    sample = sample_labelled_texts(
        docs, labels, label, sample_rows, sample_bytes, id_col, text
    )
    sample.sort(key=lambda row: row[1])
    train_set = sample[::2]
    calibration_set = sample[1::2]
    dictionaries = _build_dictionaries(train_set, dictionary_bytes)
    n_good = sum(is_good for _, is_good in sample)
    base_log_odds = math.log((n_good + 1) / (len(sample) - n_good + 1))
    if n_good in (0, len(sample)):
        return CompressionClassifier(
            dictionaries, base_log_odds, base_log_odds, 0.0, 0.0
        )
    extract_features = _make_feature_extractor(dictionaries)
    examples = np.array(
        [(*extract_features(body), is_good) for body, is_good in calibration_set]
    )
    return CompressionClassifier(dictionaries, base_log_odds, *_calibrate(*examples.T))


def score_quality(
    docs: DataFrame, model: CompressionClassifier, text: str = "text"
) -> DataFrame:
    """Add ``size_difference``, ``compression_ratio`` and ``score``, the probability that the whole text is good.

    The difference is the bytes the good dictionary saves over the bad one, and the ratio is the compressed size with
    the good dictionary, both per input byte. Shorter texts are shrunk more towards the base rate of good labels, which
    is the score for null and empty texts. All rows are retained, including duplicates, and input columns with any of
    the three names are replaced.
    """
    return_type = "struct<size_difference: double, compression_ratio: double>"
    features_df = expand_struct(
        docs,
        apply_text_udf(
            text, lambda: _make_feature_extractor(model.dictionaries), return_type
        ),
    )
    weighted_sum = model.difference_weight * F.col(
        "size_difference"
    ) + model.ratio_weight * F.ln("compression_ratio")
    prior_weight = PRIOR_BYTES / (F.length(utf8_bytes(text)) + PRIOR_BYTES)
    log_odds = prior_weight * model.base_log_odds + (1 - prior_weight) * (
        model.intercept + weighted_sum
    )
    return features_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _split_into_windows(body: bytes, size: int = WINDOW_BYTES) -> list[bytes]:
    """Split the text into even windows. In one long frame, back-references would outweigh the dictionary."""
    n_windows = -(-len(body) // size)
    return [
        body[len(body) * i // n_windows : len(body) * (i + 1) // n_windows]
        for i in range(n_windows)
    ]


def _build_dictionaries(sample: LabelledSample, max_size: int) -> tuple[bytes, ...]:
    """Build one dictionary per class, using the same size limit to avoid bias towards the larger class."""
    texts_by_class = [
        list(dict.fromkeys(body for body, is_good in sample if is_good == label))
        for label in (0, 1)
    ]
    size = min(max_size, *(sum(map(len, texts)) // 2 for texts in texts_by_class))
    return tuple(
        _train_dictionary(texts, max(size, _MIN_DICTIONARY_BYTES))
        for texts in texts_by_class
    )


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a dictionary on all the texts, or concatenate them if they fit within ``size``."""
    if sum(map(len, texts)) <= size:
        return b"\n" + b"\n".join(texts)
    windows = [
        window
        for body in texts
        for window in _split_into_windows(body, min(512, size // 8))
    ]
    return zstandard.train_dictionary(
        size, windows, k=256, d=8, level=COMPRESSION_LEVEL, split_point=1.0
    ).as_bytes()


def _make_feature_extractor(
    dictionaries: tuple[bytes, ...],
) -> Callable[[bytes], tuple[float, float]]:
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]

    def extract_features(body: bytes) -> tuple[float, float]:
        windows = _split_into_windows(body)
        smoothed_size = len(body) + PRIOR_BYTES
        bad_size, good_size = (
            sum(len(compressor.compress(window)) for window in windows)
            for compressor in compressors
        )
        return (bad_size - good_size) / smoothed_size, (
            good_size + PRIOR_BYTES / 2
        ) / smoothed_size

    return extract_features


def _calibrate(
    differences: np.ndarray, ratios: np.ndarray, labels: np.ndarray
) -> list[float]:
    """Fit a regularised logistic regression. One pseudo-example per class at the mean keeps the intercept finite."""
    feature_scales = np.array([1, 100, 25])
    features = (
        np.column_stack([np.ones(len(labels)), differences, np.log(ratios)])
        * feature_scales
    )
    features = np.vstack([features, *[features.mean(axis=0)] * 2])
    labels = np.append(labels, [0, 1])
    solver = NewtonSearch(np.zeros(3))
    while not solver.converged:
        logits = features @ solver.point
        probs = sigmoid(logits)
        hessian = features.T * (probs * (1 - probs)) @ features
        solver.advance(log_loss(logits, labels), features.T @ (probs - labels), hessian)
    return (solver.point * feature_scales).tolist()
