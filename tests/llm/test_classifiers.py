"""Tests for the three classifiers on held-out rows. All toxic texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.llm import jobs, toxicity
from shelfcast.llm.logistic import LogisticModel, fit_logistic, sigmoid
from shelfcast.llm.ngrams import NgramHasher
from shelfcast.llm.quality_classifier import fit_embedding_classifier
from shelfcast.llm.quality_rules import fit_quality_rules, text_statistics
from shelfcast.llm.samples import SampleLimits, sample_labelled_documents
from shelfcast.llm.toxicity import fit_classifier_chain, fit_toxicity_chain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import as_pandas, as_tuples


def test_hashed_counts_match_ngram_counts_regardless_of_batching():
    hasher = NgramHasher((1, 2), (2, 4), bits=30)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(1, 300, "abc")]
    buckets, counts, offsets = hasher.counts(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words, chars = text.encode().split(), f"{text}\n"
        bigrams = ("stutter" if a == b else (a, b) for a, b in zip(words, words[1:]))
        char_ngrams = (
            chars[i : i + n] for n in (2, 4) for i in range(len(chars) - n + 1)
        )
        expected = Counter([*words, *bigrams, *char_ngrams])
        assert sorted(filter(None, counts[start:end])) == sorted(expected.values())
        assert (
            buckets[start:end].tolist()
            == hasher.counts(pa.array([text])).buckets.tolist()
        )


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(
        pa.array(["a b c d e x a b c d e", "é#\n \n \né#\né#\r", "a " * 6, ""])
    )
    assert {name: values.tolist() for name, values in stats.items()} == {
        "n_words": [11, 3, 6, 0],
        "word_chars": [11, 6, 6, 0],
        "n_symbols": [0, 3, 0, 0],
        "n_dup_lines": [0, 1, 0, 0],
        "n_repeat_words": [10, 0, 6, 0],
    }


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    model = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), 0.01
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(doc_id, f"{doc_id:010}") for doc_id in range(400)]
    )
    labels = spark.range(200, 900).selectExpr("id AS doc_id", "1 AS quality")

    def collect_sample(docs, *limits):
        return as_tuples(
            sample_labelled_documents(docs, labels, ["quality"], SampleLimits(*limits))
        )

    row_limited_sample = collect_sample(docs, 20, 10_000)
    assert len(row_limited_sample) == 20
    assert collect_sample(docs.repartition(5), 20, 125) == row_limited_sample[:12]


def test_embedding_classifier_predicts_quality_on_held_out_documents(spark, medium_dir):
    result = as_pandas(jobs.quality_scores(spark, medium_dir).where("held_out"))
    labelled = result.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.85
    assert (result.predicted == (result.score >= 0.3)).all() and result.score.between(
        0, 1
    ).all()


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(40)]

    def compute_scores(name, flipped_ids):
        labels = [
            (doc_id, (doc_id + (doc_id in flipped_ids)) % 2, 0) for doc_id in range(40)
        ]
        corpus_dir = write_corpus(tmp_path / name, documents=docs, labels=labels)
        return as_tuples(jobs.quality_scores(spark, corpus_dir))

    baseline = compute_scores("plain", set())
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert held_out_ids and compute_scores("flipped", held_out_ids) == baseline


def test_quality_probabilities_are_calibrated_on_noisy_labels(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(n, 25).replace(" ", " " if n % 2 else " | "))
        for n in range(2000)
    ]
    label_rows = [(n, int(rng.random() < (0.8 if n % 2 else 0.3))) for n in range(1500)]
    docs = create_documents_df(spark, rows)
    labels = spark.createDataFrame(label_rows, ["doc_id", "quality"])
    result = as_pandas(
        fit_quality_rules(docs, labels).transform(docs.where("doc_id >= 1500"))
    )
    means = result.groupby(result.doc_id % 2)[["quality_probability", "kept"]].mean()
    assert list(means.quality_probability) == pytest.approx([0.3, 0.8], abs=0.1)
    assert means.kept[0] < 0.2 and means.kept[1] > 0.9


def test_chain_detects_toxic_words_at_end_of_long_text(spark):
    suffixes = ["you idiot", "utter scum", "zrogwump", *[""] * 7]
    rows = [
        (n, f"{generate_text(n, 20_000 if n >= 690 else 40)} {suffixes[n % 10]}")
        for n in range(700)
    ]
    docs = create_documents_df(spark, rows)
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 10 < 3) AS toxic")
    result = as_pandas(
        fit_toxicity_chain(docs, labels).transform(docs.where("doc_id >= 600"))
    )
    expected = {"insult": [0], "contempt": [1], "threat": [], "toxic": [0, 1, 2]}
    for category, suffix_indices in expected.items():
        assert (
            (result[f"{category}_score"] > 0.5)
            == (result.doc_id % 10).isin(suffix_indices)
        ).all()


def count_flagged_by_label(spark, slurs_per_example: int, **settings) -> Counter:
    """Count flagged unseen texts by label, out of 12 with one synthetic slur (1) and 100 clean (0)."""
    slurs = generate_text(1000, 12, "qrstuvwxyz").split()
    slurs_by_doc = {
        n: random.Random(n).sample(slurs, slurs_per_example) for n in range(0, 900, 5)
    }
    docs = create_documents_df(
        spark,
        [
            (n, " ".join([generate_text(n, 40), *slurs_by_doc.get(n, [])]))
            for n in range(900)
        ],
    )
    labels = spark.range(900).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    test_rows = [
        (1, f'{generate_text(1001, 20)} "{slur.upper()}!" {generate_text(1002, 20)}')
        for slur in slurs
    ]
    test_rows += [(0, generate_text(n, 40)) for n in range(2000, 2100)]
    chain = fit_toxicity_chain(
        docs, labels, settings=toxicity.ChainSettings(**settings)
    )
    result = as_pandas(chain.transform(create_documents_df(spark, test_rows)))
    return Counter(result.doc_id[result.toxic_score > jobs.MAX_HARMLESS_SCORE])


def test_decisive_ngrams_improve_single_slur_recall_without_false_positives(spark):
    flagged = count_flagged_by_label(spark, 3)
    assert (
        flagged[1] > count_flagged_by_label(spark, 3, decisive_share=1)[1]
        and not flagged[0]
    )


def test_detects_every_single_slur_when_trained_on_multi_slur_examples(spark):
    assert count_flagged_by_label(spark, 6) == {1: 12}


def test_downstream_classifier_trains_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []

    def fake_fit_logistic(features, targets, l2):
        fit_calls.append((features, targets))
        return LogisticModel(np.zeros(features.shape[1]), bias=len(fit_calls) - 1)

    monkeypatch.setattr(toxicity, "fit_logistic", fake_fit_logistic)
    docs = create_documents_df(
        spark, [(n, "calm" if n % 3 else "calm rude") for n in range(120)]
    )
    labels = spark.range(120).selectExpr(
        "id doc_id", "id % 3 = 0 AS rude", "id % 6 = 0 AS worse"
    )
    fit_classifier_chain(docs, labels, ["rude", "worse"])
    (_, all_targets), (downstream_features, _) = fit_calls[3], fit_calls[7]
    for fold in range(3):
        in_fold = downstream_features[:, -1] == sigmoid(fold)
        assert in_fold.sum() == 40
        assert fit_calls[fold][1].tolist() == all_targets[~in_fold].tolist()


def test_probabilities_default_to_one_half_without_labels(spark):
    docs = create_documents_df(
        spark, [(1, generate_text(1, 20)), (2, None)]
    ).selectExpr("*", "'old' AS score")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for fit in (fit_embedding_classifier, fit_quality_rules, fit_toxicity_chain):
        docs = fit(docs, labels).transform(docs)
    actual = as_tuples(
        docs, "doc_id", "score", "quality_probability", "toxic_score", "kept"
    )
    assert actual == [(1, 0.5, 0.5, 0.5, True), (2, 0.5, 0.5, 0.5, False)]
