"""Toxicity scoring with a classifier chain (Read et al., 2011).

Categories are predicted in sequence, each by a logistic regression on the text's n-grams and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later
classifiers learn how reliable those are on unseen data.

Each classifier uses only n-grams that are significantly associated with its category. Each n-gram
is scored from 0 to 1 by how far its frequency exceeds the baseline for texts of the same length. A
single slur therefore gets full weight regardless of text length, while a weakly associated n-gram
matters only if it occurs often.

Toxic training texts usually contain several slurs, so a regression would learn that one is not
enough. To avoid this, a classifier uses only the top few scores of its *decisive* n-grams, those
that rarely occur outside the category (k-max pooling; Kalchbrenner et al., 2014). The n-grams of one
complete slur saturate these features just as many slurs do, while a chance match on a single n-gram
does not. The top scores across all its n-grams are also included, as a fallback for when there are
too few labels to identify any as decisive. Case and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import sizes_to_offsets, segment_sums
from shelfcast.llm.logistic import LogisticModel, fit_logistic
from shelfcast.llm.ngrams import NO_NGRAM, NgramCounts, NgramHasher
from shelfcast.llm.samples import (
    SampleLimits,
    collect_sample,
    sample_labelled_documents,
)
from shelfcast.llm.texts import (
    text_or_empty,
    slice_texts_by_size,
    with_computed_columns,
)

# Common English keywords used to assign abuse categories to texts already labelled as toxic.
CATEGORY_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}
# An n-gram scores 0.5 when its frequency in a text is this multiple of its baseline frequency.
_SIGNIFICANT_EXCESS = 100
# The k in k-max pooling. A four-letter word yields this many n-grams of its own: the word itself
# and two character n-grams with a leading or trailing space.
_POOLED_VALUES = 3


@dataclass(frozen=True)
class ChainSettings:
    """Settings for the classifier chain.

    Attributes:
        hasher: Produces the candidate n-gram features. With too few buckets, long texts would hit
            decisive buckets through hash collisions. Only observed buckets use memory.
        features_per_link: Maximum number of n-grams selected per classifier.
        min_evidence: Minimum likelihood-ratio statistic for selecting an n-gram. About one in
            30,000 reaches the default by chance.
        decisive_share: An n-gram is decisive if at least this fraction of the texts containing it
            are in the category, after smoothing with two extra negatives. The default requires at
            least 38 texts.
        l2: L2 regularization strength.
        folds: Number of folds for the out-of-fold probabilities.
        sample: Size limits for the labelled training sample.
    """

    hasher: NgramHasher = NgramHasher((1,), (5,), bits=30, lowercase=True)
    features_per_link: int = 512
    min_evidence: float = 16.0
    decisive_share: float = 0.95
    l2: float = 0.1
    folds: int = 3
    sample: SampleLimits = SampleLimits()


class CategoryClassifier(NamedTuple):
    """A single-category model over selected ``buckets``, their top scores and preceding categories.

    ``usual_shares`` holds each bucket's baseline rate: its fraction of all n-grams in texts outside
    the category.
    """

    buckets: np.ndarray
    usual_shares: np.ndarray
    is_decisive: np.ndarray
    model: LogisticModel


@dataclass(frozen=True, eq=False)
class ClassifierChain:
    """A fitted chain with one classifier per category, in prediction order."""

    hasher: NgramHasher
    links: Mapping[str, CategoryClassifier]

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace a ``<category>_score`` probability column for each category.

        The full text is scored. Null and empty texts score the same as any text without selected
        n-grams. Rows are scored independently, so identical texts get identical scores.
        """
        all_buckets = np.unique(
            np.concatenate([classifier.buckets for classifier in self.links.values()])
        )

        def score_texts(texts: pa.Array) -> dict[str, np.ndarray]:
            ngrams = _count_ngrams(texts, self.hasher)
            scores = {}
            term_freqs = _term_frequencies(ngrams, all_buckets)
            sizes = segment_sums(ngrams.counts, ngrams.bounds)
            for category, classifier in self.links.items():
                ngram_scores = _excess_frequency_scores(
                    term_freqs[:, all_buckets.searchsorted(classifier.buckets)],
                    sizes,
                    classifier.usual_shares,
                )
                features = _build_feature_matrix(
                    ngram_scores, classifier.is_decisive, scores.values()
                )
                scores[f"{category}_score"] = classifier.model.probabilities(features)
            return scores

        schema = ", ".join(f"`{category}_score` double" for category in self.links)
        return with_computed_columns(docs, text_or_empty(text), score_texts, schema)


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain on the 0/1 ``categories`` columns of ``labels``, in order, joined on ``doc_id``.

    See :func:`sample_labelled_documents` for how null and duplicate labels are handled. A category
    with no positive examples scores close to 0; with no labelled documents, all scores are 0.5.
    """
    return _fit_classifier_chain(
        sample_labelled_documents(docs, labels, categories, settings.sample),
        categories,
        settings,
    )


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    category_words: Mapping[str, Sequence[str]] = CATEGORY_WORDS,
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain like :func:`fit_classifier_chain`, but from a single binary toxicity label.

    A toxic training document is assigned to every category for which it contains a keyword.
    ``label`` itself is the last target in the chain, so abuse that uses other words is learned too.
    The keyword lists are not used for scoring.
    """
    patterns = {
        category: r"(?iU)\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"
        for category, words in category_words.items()
    }
    sample_df = sample_labelled_documents(
        docs, labels, [label], settings.sample
    ).withColumns(
        {
            name: (col(label) > 0) & col("text").rlike(pattern)
            for name, pattern in patterns.items()
        }
    )
    return _fit_classifier_chain(sample_df, [*category_words, label], settings)


def _fit_classifier_chain(
    sample_df: DataFrame, categories: Sequence[str], settings: ChainSettings
) -> ClassifierChain:
    texts, targets = collect_sample(sample_df, categories)
    observed_buckets, ngrams = _count_ngrams_reindexed(texts, settings.hasher)
    sizes = segment_sums(ngrams.counts, ngrams.bounds)
    fold_ids = np.arange(len(texts)) % settings.folds
    # Train one model per held-out fold, then a final model on all rows.
    train_masks = [fold_ids != fold for fold in range(settings.folds + 1)]
    doc_freqs_by_fold = [
        _document_frequencies(ngrams, train_mask, len(observed_buckets))
        for train_mask in train_masks
    ]
    classifiers, previous_probs = {}, []
    for category, is_positive in zip(categories, targets.T > 0):
        out_of_fold_probs = np.zeros(len(texts))
        for train_mask, doc_freqs in zip(train_masks, doc_freqs_by_fold):
            buckets, is_decisive = _select_discriminative_buckets(
                ngrams, train_mask, is_positive, doc_freqs, settings
            )
            term_freqs = _term_frequencies(ngrams, buckets)
            negative_mask = train_mask & ~is_positive
            baseline_rates = term_freqs[negative_mask].sum(axis=0) / max(
                sizes[negative_mask].sum(), 1
            )
            features = _build_feature_matrix(
                _excess_frequency_scores(term_freqs, sizes, baseline_rates),
                is_decisive,
                previous_probs,
            )
            model = fit_logistic(
                features[train_mask], is_positive[train_mask], settings.l2
            )
            out_of_fold_probs[~train_mask] = model.probabilities(features[~train_mask])
        classifiers[category] = CategoryClassifier(
            observed_buckets[buckets], baseline_rates, is_decisive, model
        )
        previous_probs.append(out_of_fold_probs)
    return ClassifierChain(settings.hasher, classifiers)


def _count_ngrams(texts: pa.Array, hasher: NgramHasher) -> NgramCounts:
    return hasher.counts(pc.replace_substring_regex(texts, r"\pP", " "))


def _count_ngrams_reindexed(
    texts: pa.Array, hasher: NgramHasher
) -> tuple[np.ndarray, NgramCounts]:
    """Return the sorted observed buckets, ``NO_NGRAM`` first, and counts reindexed against them."""
    chunks = [
        _count_ngrams(texts[row_slice], hasher)
        for row_slice in [slice(0), *slice_texts_by_size(texts)]
    ]
    buckets, counts, offsets = zip(*chunks)
    sizes = np.concatenate([np.diff(chunk) for chunk in offsets])
    observed_buckets = np.union1d(
        pa.chunked_array(buckets).unique().to_numpy(), np.int32(NO_NGRAM)
    )
    for chunk in buckets:
        chunk[:] = observed_buckets.searchsorted(chunk)
    return observed_buckets, NgramCounts(
        np.concatenate(buckets), np.concatenate(counts), sizes_to_offsets(sizes)
    )


def _document_frequencies(
    ngrams: NgramCounts, rows: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return each bucket's document frequency among the texts selected by the ``rows`` mask."""
    counts = np.zeros(num_buckets, np.int32)
    np.add.at(counts, ngrams.buckets[rows.repeat(np.diff(ngrams.bounds))], np.int32(1))
    return counts


def _select_discriminative_buckets(
    ngrams: NgramCounts,
    rows: np.ndarray,
    is_positive: np.ndarray,
    doc_freqs: np.ndarray,
    settings: ChainSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a category's most overrepresented buckets, sorted by id, and whether each is decisive.

    Candidates are ranked by the G-test (Dunning, 1993).
    """
    positive_doc_freqs = _document_frequencies(
        ngrams, rows & is_positive, len(doc_freqs)
    )
    positive_doc_freqs[NO_NGRAM] = 0
    buckets = np.flatnonzero(positive_doc_freqs > 1)
    num_positive = np.sum(rows & is_positive)
    num_docs = rows.sum()
    positive_hits = positive_doc_freqs[buckets]
    total_hits = doc_freqs[buckets]
    observed = np.array(
        [
            [positive_hits, total_hits - positive_hits],
            [
                num_positive - positive_hits,
                num_docs - num_positive - total_hits + positive_hits,
            ],
        ]
    )
    expected = (
        observed.sum(0, keepdims=True)
        * observed.sum(1, keepdims=True)
        / max(num_docs, 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistics = (
        2 * np.sum(observed * np.log(ratios), axis=(0, 1)) * (ratios[0, 0] > 1)
    )
    significant = np.flatnonzero(g_statistics >= settings.min_evidence)
    selected = significant[
        np.argsort(-g_statistics[significant], kind="stable")[
            : settings.features_per_link
        ]
    ]
    selected.sort()
    return (
        buckets[selected],
        positive_hits[selected] / (total_hits[selected] + 2) >= settings.decisive_share,
    )


def _term_frequencies(ngrams: NgramCounts, buckets: np.ndarray) -> np.ndarray:
    """Return a text-by-bucket count matrix for the given ``buckets``, which must be sorted."""
    term_freqs = np.zeros((len(ngrams.bounds) - 1, len(buckets)), np.float32)
    if len(buckets):
        hits = np.flatnonzero(
            pc.is_in(pa.array(ngrams.buckets), pa.array(buckets, pa.int32()))
        )
        text_indices = ngrams.bounds.searchsorted(hits, "right") - 1
        term_freqs[text_indices, buckets.searchsorted(ngrams.buckets[hits])] = (
            ngrams.counts[hits]
        )
    return term_freqs


def _build_feature_matrix(
    ngram_scores: np.ndarray, is_decisive: np.ndarray, previous_probs: Iterable
) -> np.ndarray:
    pooled = _top_k_per_row(ngram_scores[:, is_decisive]), _top_k_per_row(ngram_scores)
    return np.column_stack([ngram_scores[:, ~is_decisive], *pooled, *previous_probs])


def _top_k_per_row(values: np.ndarray) -> np.ndarray:
    """Return the top k values of each row in ascending order, zero-padded if there are fewer."""
    padded = np.pad(values, [(0, 0), (0, _POOLED_VALUES)])
    padded.sort(axis=1)
    return padded[:, -_POOLED_VALUES:]


def _excess_frequency_scores(
    uses: np.ndarray, sizes: np.ndarray, baseline_rates: np.ndarray
) -> np.ndarray:
    return uses / np.maximum(
        uses + _SIGNIFICANT_EXCESS * np.outer(sizes, baseline_rates), 1
    )
