"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own distribution over pieces. A text's likelihood in a language is summed over
all segmentations (Kudo, 2018) using the forward algorithm. Pieces never cross word boundaries, so
the sum factorizes over words and each distinct word in a batch is scored only once.

The models are fitted by expectation maximization (EM): Spark counts words, tasks compute expected
piece counts, and Spark aggregates them. The driver collects one value per language and piece.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, pmod, struct, xxhash64
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import segment_sums
from shelfcast.llm.lattice import Lattice, PieceTrie
from shelfcast.llm.logistic import softmax
from shelfcast.llm.texts import (
    MEGABYTE,
    Batches,
    split_batches,
    split_words,
    text_or_empty,
    slice_texts_by_size,
    with_computed_columns,
)
from shelfcast.session import materialize
from shelfcast.sources import files

UNDETERMINED = "und"
# SentencePiece encodes spaces as this character.
_SPACE_MARK = "▁"
_BATCH_BYTES = 32 * MEGABYTE
_LATTICE_BYTES = 4 * MEGABYTE
_SAMPLE_HASH_RANGE = 2**40
_RANDOM_BYTE_LOG_PROBABILITY = -np.log(256)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for fitting the language models.

    Attributes:
        texts_per_language: Target sample size. Languages with more labelled texts are
            downsampled to this many in expectation.
        iterations: Number of EM iterations, starting from a uniform distribution over pieces.
        smoothing: Pseudocount added to every piece, so no text has zero probability in any language.
        max_languages: Maximum number of distinct labels. Exceeding it is treated as an input error.
    """

    texts_per_language: int = 2_000
    iterations: int = 3
    smoothing: float = 0.05
    max_languages: int = 1_000


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A fitted model with per-language piece log probabilities and log priors from label counts."""

    pieces: PieceTrie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` (posterior probability) columns.

        The full text is lowercased and scored. Null texts and texts without letters get ``und``
        with score 0, as do all texts if the model has no languages. Ties are broken by language
        name. Rows are processed independently, so duplicates are preserved.
        """
        schema = "lang_pred string, score double"
        return with_computed_columns(
            docs, text_or_empty(text_col), self._predict, schema, _BATCH_BYTES
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows whose language is identified with at least ``min_score``, unchanged.

        The score is only relative to the trained languages, so the top language must also beat a
        uniform baseline over pieces, and at least one word must be more likely than random bytes.
        One word is enough, because numbers and keys can dominate the likelihood of a short text.
        """
        df = docs.select(
            struct("*").alias("row"), text_or_empty(text_col).alias("text")
        )
        flag_identified = partial(self._judge, min_score)
        df = with_computed_columns(
            df, col("text"), flag_identified, "is_identified boolean", _BATCH_BYTES
        )
        return df.filter("is_identified").select("row.*")

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood of each text in each language."""
        scores, _, word_ids, offsets = self._score_words(texts, self.log_probabilities)
        return np.column_stack([segment_sums(row[word_ids], offsets) for row in scores])

    def _score_words(
        self, texts: pa.Array, models: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return distinct words' scores and byte lengths, per-occurrence word ids and text offsets."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        lowercased = pc.utf8_lower(words.dictionary).dictionary_encode()
        scores = np.empty((models.shape[1], len(lowercased.dictionary)))
        for chunk in slice_texts_by_size(lowercased.dictionary, _LATTICE_BYTES):
            lattice = Lattice(lowercased.dictionary[chunk], self.pieces)
            scores[:, chunk] = lattice.log_likelihoods(models).T
        word_ids = lowercased.indices.take(words.indices).to_numpy()
        return (
            scores,
            pc.binary_length(lowercased.dictionary).to_numpy() + 1,
            word_ids,
            offsets,
        )

    def _predict(self, texts: pa.Array) -> dict[str, object]:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = _has_letter(texts)
            posteriors = softmax(self.log_likelihoods(texts) + self.log_priors)[
                has_letter
            ]
            lang_ids[has_letter], scores[has_letter] = posteriors.argmax(
                axis=1
            ), posteriors.max(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            "score": scores,
        }

    def _judge(self, min_score: float, texts: pa.Array) -> dict[str, object]:
        if not self.languages:
            return {"is_identified": np.zeros(len(texts), bool)}
        uniform_model = np.full(self.pieces.size, -np.log(self.pieces.size))
        models = np.column_stack([self.log_probabilities, uniform_model])
        word_scores, byte_lengths, word_ids, offsets = self._score_words(texts, models)
        text_scores = np.column_stack(
            [segment_sums(row[word_ids], offsets) for row in word_scores]
        )
        lang_scores = text_scores[:, :-1]
        baseline = text_scores[:, -1]
        is_word = (
            word_scores[:-1].max(axis=0) > byte_lengths * _RANDOM_BYTE_LOG_PROBABILITY
        )
        is_language = (lang_scores.max(axis=1) > baseline) & (
            segment_sums(is_word[word_ids], offsets) > 0
        )
        is_confident = softmax(lang_scores + self.log_priors).max(axis=1) >= min_score
        return {"is_identified": _has_letter(texts) & is_language & is_confident}


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def load_pieces(spark: SparkSession, path: str) -> PieceTrie:
    """Load a SentencePiece vocabulary, ignoring scores and control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_proto=files.read_bytes(spark, path))
    ids = list(range(model.get_piece_size()))
    special_flags = zip(
        model.is_control(ids), model.is_unknown(ids), model.is_byte(ids)
    )
    pieces = (
        piece
        for piece, flags in zip(model.id_to_piece(ids), special_flags)
        if not any(flags)
    )
    return PieceTrie(piece.replace(_SPACE_MARK, " ").encode() for piece in pieces)


def fit_language_identifier(
    docs: DataFrame,
    pieces: PieceTrie,
    label_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageIdentifier:
    """Fit a language identifier on the ``text`` column, using the labels in ``label_col``.

    Rows with a null text or label are dropped. Duplicate texts contribute to word counts once but
    all count towards the language prior. Sampling is by text hash and independent of partitioning.
    """
    labelled_docs = docs.select(
        col(label_col).cast("string").alias("lang"), "text"
    ).dropna()
    label_counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .take(settings.max_languages + 1)
    )
    if len(label_counts) > settings.max_languages:
        raise ValueError(
            f"{label_col} has more than {settings.max_languages} different values"
        )
    languages = tuple(language for language, _ in label_counts)
    n_texts = np.array([count for _, count in label_counts], np.float64)
    log_probabilities = np.full((pieces.size, len(languages)), -np.log(pieces.size))

    if languages:
        lang_id = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
        sample_rate = get(
            lit((settings.texts_per_language / n_texts).tolist()), col("lang")
        )
        word_counts = materialize(
            labelled_docs.withColumn("lang", lang_id)
            .filter(
                pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE))
                < sample_rate * _SAMPLE_HASH_RANGE
            )
            .distinct()
            .mapInArrow(_count_words, "lang int, word string, count long")
            .groupBy("lang", "word")
            .agg(F.sum("count").alias("count"))
        ).coalesce(docs.sparkSession.sparkContext.defaultParallelism)
        for _ in range(settings.iterations):
            counts = (
                _compute_expected_counts(word_counts, pieces, log_probabilities)
                + settings.smoothing
            )
            log_probabilities = np.log(counts / counts.sum(axis=0))
    return LanguageIdentifier(
        pieces, languages, log_probabilities, np.log(n_texts / n_texts.sum())
    )


def _split_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for lang_id in batch["lang"].unique():
            yield batch.filter(pc.equal(batch["lang"], lang_id))


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(_split_by_language(batches), "text", _BATCH_BYTES):
        words, counts = (
            split_words(pc.utf8_lower(batch["text"]))[0].value_counts().flatten()
        )
        lang_ids = pa.repeat(batch["lang"][0], len(words))
        yield pa.record_batch({"lang": lang_ids, "word": words, "count": counts})


def _compute_expected_counts(
    word_counts: DataFrame, pieces: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    run_e_step = partial(_run_e_step, pieces, log_probabilities)
    partial_counts = word_counts.mapInArrow(run_e_step, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _run_e_step(
    pieces: PieceTrie, log_probabilities: np.ndarray, batches: Batches
) -> Batches:
    counts = np.zeros(log_probabilities.shape)
    for batch in split_batches(_split_by_language(batches), "word", _LATTICE_BYTES):
        lang_id = batch["lang"][0].as_py()
        lattice = Lattice(batch["word"], pieces)
        lang_model = np.ascontiguousarray(log_probabilities[:, lang_id])
        counts[:, lang_id] += lattice.expected_counts(
            lang_model, batch["count"].to_numpy()
        )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "uses": counts.ravel()[flat_indices]})
