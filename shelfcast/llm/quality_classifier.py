"""A fastText-style classifier using averaged subword embeddings (Joulin et al., 2017).

Each hashed word and character n-gram has a learned embedding. A document is represented by the mean
of its n-gram embeddings, which a softmax layer maps to class probabilities. The model is trained on
a bounded sample of labelled documents and can score any number of documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import segment_sums
from shelfcast.llm.logistic import sigmoid, softmax
from shelfcast.llm.ngrams import NO_NGRAM, NgramHasher
from shelfcast.llm.samples import (
    SampleLimits,
    collect_sample,
    sample_labelled_documents,
)
from shelfcast.llm.texts import text_or_empty, with_computed_columns

_NUM_CLASSES = 2


@dataclass(frozen=True)
class EmbeddingSettings:
    """Hyperparameters for the embedding classifier.

    Attributes:
        hasher: Maps n-grams to embedding buckets.
        dimensions: Embedding size.
        epochs: Number of stochastic gradient descent passes over the sample.
        learning_rate: Initial learning rate, which decays linearly to zero.
        sample: Size limits for the training sample.
        seed: Random seed for weight initialization and training order.
    """

    hasher: NgramHasher = NgramHasher()
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    sample: SampleLimits = SampleLimits()
    seed: int = 42


@dataclass(frozen=True, eq=False)
class EmbeddingClassifier:
    """A fitted binary classifier: per-bucket embeddings, ``output`` weights and ``biases``."""

    hasher: NgramHasher
    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column with the probability of label 1 for the full text.

        Null or empty text has no n-grams, so its score depends only on the biases. Rows are scored
        independently, so identical texts get identical scores.
        """
        # The model is linear before the softmax, so tasks only need each bucket's logit for label 1.
        bucket_logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bucket_logits[NO_NGRAM] = 0
        hasher = self.hasher
        bias = float(self.biases[1] - self.biases[0])

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            logit_sums = np.zeros(len(texts))
            ngram_counts = np.zeros(len(texts))
            for buckets, offsets in hasher.occurrences(texts):
                logit_sums += segment_sums(bucket_logits.take(buckets), offsets)
                ngram_counts += np.diff(
                    offsets - np.flatnonzero(buckets == NO_NGRAM).searchsorted(offsets)
                )
            return {"score": sigmoid(logit_sums / np.maximum(ngram_counts, 1) + bias)}

        return with_computed_columns(
            docs, text_or_empty(text), score_batch, "score double"
        )


def fit_embedding_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: EmbeddingSettings = EmbeddingSettings(),
) -> EmbeddingClassifier:
    """Train on the binary column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    See :func:`sample_labelled_documents` for how null and duplicate labels are handled. With no
    labelled documents, the model always predicts 0.5.
    """
    texts, label_values = collect_sample(
        sample_labelled_documents(docs, labels, [label], settings.sample), [label]
    )
    examples = settings.hasher.shares(texts)
    one_hot = np.eye(_NUM_CLASSES, dtype=np.float32)
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.hasher.size, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, _NUM_CLASSES)
    )
    output_weights = output_weights.astype(np.float32)
    biases = np.zeros(_NUM_CLASSES, np.float32)

    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    lr_schedule = np.linspace(
        settings.learning_rate, 0, len(order), endpoint=False, dtype=np.float32
    )
    for index, lr in zip(order, lr_schedule):
        buckets, frequencies = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = frequencies @ vectors
        error = (
            softmax(doc_vector @ output_weights + biases)
            - one_hot[int(label_values[index, 0] > 0)]
        )
        # Normalize so that the update to the document vector is independent of the n-gram count.
        step_sizes = frequencies * (
            lr / max(frequencies @ frequencies, np.finfo(np.float32).eps)
        )
        embeddings[buckets] = vectors - np.dot(
            step_sizes[:, None], (output_weights @ error)[None]
        )
        output_weights -= (
            lr / (1 + doc_vector @ doc_vector) * np.outer(doc_vector, error)
        )
        biases -= lr / (1 + doc_vector @ doc_vector) * error
    return EmbeddingClassifier(settings.hasher, embeddings, output_weights, biases)
