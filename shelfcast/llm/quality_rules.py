"""Quality filtering with length and repetition thresholds and a calibrated logistic regression.

The regression uses hashed word and character n-gram features. Probabilities are calibrated by Platt
scaling (Platt, 1999) on out-of-fold margins, so a fixed threshold keeps its meaning across refits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_segment_ids,
    segment_sums,
    duplicate_mask,
    hash_spans,
    hash_windows,
)
from shelfcast.llm.logistic import LogisticModel, fit_logistic, sigmoid
from shelfcast.llm.ngrams import NgramHasher
from shelfcast.llm.samples import (
    SampleLimits,
    collect_sample,
    sample_labelled_documents,
)
from shelfcast.llm.texts import (
    Words,
    find_words,
    is_continuation_byte,
    text_or_empty,
    with_computed_columns,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "quality_probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in repeated five-word windows.
        min_probability: Minimum calibrated probability of good quality.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class RegressionSettings:
    """Hyperparameters for the logistic regression.

    Attributes:
        hasher: Feature hasher. A feature's value is the square root of its relative frequency.
        epochs: Number of stochastic gradient descent passes over the sample.
        learning_rate: Initial learning rate, which Adagrad decays per weight.
        folds: Number of cross-validation folds used to get out-of-fold margins for calibration.
        sample: Size limits for the training sample.
    """

    hasher: NgramHasher = NgramHasher()
    epochs: int = 3
    learning_rate: float = 0.5
    folds: int = 3
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True, eq=False)
class QualityRules:
    """A fitted filter: per-bucket weights and a ``calibration`` from margins to probabilities."""

    hasher: NgramHasher
    weights: np.ndarray
    bias: float
    calibration: LogisticModel

    def transform(
        self,
        docs: DataFrame,
        thresholds: QualityThresholds = QualityThresholds(),
        text: str = "text",
    ) -> DataFrame:
        """Add or replace quality metric and filter columns, computed over the full text.

        These are the columns of :func:`text_statistics`, ``quality_probability``,
        ``base_failed`` (too short or too repetitive) and ``kept``. Null text is treated as empty:
        all its counts are 0 and it fails. Thresholds are inclusive. Duplicate rows are preserved.
        """

        def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
            return {
                **text_statistics(texts),
                "quality_probability": self.probabilities(texts),
            }

        n_words = col("n_words")
        n_repeat_words = col("n_repeat_words")
        is_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        passes_classifier = col("quality_probability") >= thresholds.min_probability
        return (
            with_computed_columns(
                docs, text_or_empty(text), compute_metrics, _METRICS_SCHEMA
            )
            .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
            .withColumn("kept", ~col("base_failed") & passes_classifier)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is of good quality."""
        buckets, counts, offsets = self.hasher.counts(texts)
        norms = np.sqrt(np.maximum(segment_sums(counts, offsets), 1))
        margins = (
            segment_sums(self.weights.take(buckets) * np.sqrt(counts), offsets) / norms
        )
        return self.calibration.probabilities(margins[:, None] + self.bias)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: RegressionSettings = RegressionSettings(),
) -> QualityRules:
    """Train on the binary column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    See :func:`sample_labelled_documents` for how null and duplicate labels are handled. With no
    labelled documents every probability is 0.5, so by default only length and repetition matter.
    """
    texts, label_values = collect_sample(
        sample_labelled_documents(docs, labels, [label], settings.sample), [label]
    )
    examples = settings.hasher.shares(texts)
    is_positive = label_values[:, 0] > 0
    fold_ids = np.arange(len(examples)) % settings.folds
    weights, biases = _fit_sgd(examples, is_positive, fold_ids, settings)
    margins = [
        np.sqrt(frequencies) @ weights[buckets, fold] + biases[fold]
        for (buckets, frequencies), fold in zip(examples, fold_ids)
    ]
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    smoothed_targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    calibration = fit_logistic(np.reshape(margins, (-1, 1)), smoothed_targets, l2=1e-3)
    return QualityRules(
        settings.hasher, weights[:, -1].copy(), float(biases[-1]), calibration
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, symbol and repetition counts for each text.

    Returns ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    in ``#*$%&|<>``; ``n_dup_lines``, the lines containing a word that duplicate an earlier line;
    and ``n_repeat_words``, the words in five-word windows that occur more than once in the text.
    """
    words = find_words(texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(mask).searchsorted(words.text_bounds))

    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - count_bytes(is_continuation_byte(words.data)),
        "n_symbols": count_bytes(
            np.any([words.data == symbol for symbol in SYMBOLS], axis=0)
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _fit_sgd(
    examples: list[tuple[np.ndarray, np.ndarray]],
    is_positive: np.ndarray,
    fold_ids: np.ndarray,
    settings: RegressionSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a weight column and bias per held-out fold, plus a final pair trained on all examples."""
    n_models = settings.folds + 1
    lr = np.float32(settings.learning_rate)
    weights = np.zeros((settings.hasher.size, n_models), np.float32)
    biases = np.zeros(n_models, np.float32)
    train_mask = 1 - np.eye(n_models, dtype=np.float32)
    weight_sq_grads = np.full_like(weights, 1e-2)
    bias_sq_grads = np.ones_like(biases)
    for _ in range(settings.epochs):
        for (buckets, frequencies), target, fold in zip(
            examples, is_positive, fold_ids
        ):
            features = np.sqrt(frequencies)
            active_weights = weights.take(buckets, axis=0)
            errors = (
                sigmoid(features @ active_weights + biases) - target
            ) * train_mask[fold]
            gradient = np.dot(features[:, None], errors[None])
            sq_grads = weight_sq_grads[buckets] = (
                weight_sq_grads.take(buckets, axis=0) + gradient**2
            )
            weights[buckets] = active_weights - lr * gradient / np.sqrt(sq_grads)
            bias_sq_grads += errors**2
            biases -= lr * errors / np.sqrt(bias_sq_grads)
    return weights, biases


def _count_duplicate_lines(words: Words) -> np.ndarray:
    byte_offsets, word_offsets = words.lines()
    has_word = np.diff(word_offsets) > 0
    starts = byte_offsets[:-1][has_word]
    ends = byte_offsets[1:][has_word]
    text_ids = np.searchsorted(words.text_bounds, starts, side="right") - 1
    keys = (
        hash_spans(words.data, starts, ends) + text_ids.view(np.uint64) * GOLDEN_GAMMA
    )
    return np.bincount(text_ids[duplicate_mask(keys)], minlength=len(words.bounds) - 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.bounds)
    hashes = hash_windows(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[REPEAT_WINDOW - 1 :])
    keys = hashes[starts] + text_ids[starts].view(np.uint64) * GOLDEN_GAMMA
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(key_ids)[key_ids] > 1]
    is_covered = np.zeros(len(text_ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return segment_sums(is_covered, words.bounds)
