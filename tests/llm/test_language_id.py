"""Tests for the lattice against brute-force segmentation, and for held-out language ID accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from shelfcast.llm import jobs
from shelfcast.llm.language_id import LanguageSettings, fit_language_identifier
from shelfcast.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import as_pandas, as_tuples

MULTIBYTE_TOKENS = sorted(
    map(str.encode, [" a", " ab", "ab", "aba", "ba", "bab", "é", "aéb", "b "])
)
VOCABULARY = [*(bytes([value]) for value in range(256)), *MULTIBYTE_TOKENS]


def enumerate_segmentations(data):
    if not data:
        yield []
    for token_id, token in enumerate(VOCABULARY):
        if data.startswith(token):
            yield from (
                [token_id, *rest]
                for rest in enumerate_segmentations(data[len(token) :])
            )


def test_forward_sums_and_expected_counts_match_brute_force():
    words = ["abababa", "b", "aéb", "日a", "babab"]
    counts = np.array([3, 1, 2, 5, 1])
    token_probs = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY)), 2).T
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY))
    for word, count in zip(words, counts):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        probs = np.array(
            [token_probs[token_ids].prod(axis=0) for token_ids in segmentations]
        )
        likelihoods.append(probs.sum(axis=0))
        for token_ids, posterior in zip(segmentations, probs[:, 0] / probs[:, 0].sum()):
            np.add.at(expected_counts, token_ids, count * posterior)
    lattice = Lattice(pa.array(words), PieceTrie(MULTIBYTE_TOKENS))
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(token_probs)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(token_probs[:, 0]), counts), expected_counts
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    result = as_pandas(jobs.document_languages(spark, medium_dir).where("held_out"))
    labelled = result.merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    assert len(labelled) > 200 and (labelled.lang == labelled.lang_pred).mean() > 0.98


def test_filter_drops_only_gibberish_and_unknown_languages(spark, small_dir):
    # Synthetic data: random letters, random digits and sentences in languages not seen in training.
    out_of_distribution_texts = [
        generate_text(1, 60, "abcdefghijklmnopqrstuvwxyz"),
        np.random.default_rng(1).bytes(200).hex(),
        "Это обычный текст на русском языке для проверки",
        "日本語のテキストです",
    ]
    docs = jobs.read_corpus_table(spark, small_dir, "documents")
    # Synthetic data: a short text with a fake key and card number, which the filter must keep.
    doc_with_secrets = create_documents_df(
        spark, [(-9, f'The token = "{"9d3c8f" * 7}" and 4000123412341234.')]
    )
    docs = docs.unionByName(doc_with_secrets, allowMissingColumns=True)
    docs_to_drop = create_documents_df(
        spark, enumerate(out_of_distribution_texts, -len(out_of_distribution_texts))
    )
    all_docs = docs.unionByName(docs_to_drop, allowMissingColumns=True)
    filtered_docs = corpus_pipeline.keep_known_languages(spark, all_docs, small_dir)
    assert as_tuples(filtered_docs, "doc_id") == as_tuples(docs, "doc_id")


def test_scores_full_text_and_handles_ties_and_texts_without_letters(spark):
    abc_text = generate_text(1, 200, "abc")
    xyz_text = generate_text(2, 200, "xyz")
    rows = [
        (abc_text, "aa"),
        (xyz_text, "zz"),
        (xyz_text, "yy"),
        (None, "no"),
        (abc_text, None),
    ]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_identifier(labelled, PieceTrie(MULTIBYTE_TOKENS))
    texts = [
        None,
        "",
        "12 !? ²",
        "CAB",
        "zyx",
        f"{xyz_text} {generate_text(3, 20_000, 'abc')}",
    ]
    docs = create_documents_df(spark, enumerate(texts)).selectExpr(
        "*", "'old' AS score"
    )
    predictions = as_tuples(model.transform(docs), "doc_id", "lang_pred", "score")
    assert [row[1:] for row in predictions] == [
        *[("und", 0)] * 3,
        ("aa", pytest.approx(1)),
        ("yy", pytest.approx(0.5)),
        ("aa", pytest.approx(1)),
    ]
    filtered_docs = model.keep_identified(docs, min_score=0.6)
    assert as_tuples(filtered_docs, "doc_id", "score") == [(3, "old"), (5, "old")]

    empty_model = fit_language_identifier(
        labelled.where("lang IS NULL"), PieceTrie(MULTIBYTE_TOKENS)
    )
    assert set(as_tuples(empty_model.transform(docs), "lang_pred", "score")) == {
        ("und", 0)
    }
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_identifier(
            labelled, PieceTrie([]), settings=LanguageSettings(max_languages=2)
        )
