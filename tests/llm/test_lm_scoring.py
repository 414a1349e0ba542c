"""Tests for the log-bilinear model's gradients, normalization and training."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import jobs, log_bilinear
from shelfcast.llm.arrays import sort_with_indices
from shelfcast.llm.lm_scoring import LanguageModelSettings, score_with_language_model
from shelfcast.llm.log_bilinear import LogBilinear
from shelfcast.llm.token_tree import TokenTree
from tests.llm.corpus import create_documents_df
from tests.support import as_pandas


@pytest.fixture
def model():
    untrained = LogBilinear.untrained(
        np.array([0.5, 0.3, 0.15, 0.05]), 2, dimensions=3, seed=1
    )
    return replace(
        untrained,
        parameters=np.random.default_rng(2).normal(size=len(untrained.parameters)),
    )


def compute_logits(model, context):
    layers = model.layers(model.parameters)
    matrices = np.split(layers.positions, model.context)
    predicted = sum(
        layers.inputs[token] @ matrix for token, matrix in zip(context, matrices)
    )
    return layers.outputs @ predicted + layers.biases


def test_probabilities_match_full_softmax_and_contexts_respect_text_boundaries(model):
    targets = np.array([0, 1, 2, 3, 1, 1], np.uint16)
    contexts = model.contexts(targets, np.array([0, 3, 4, 6]))
    assert contexts.tolist() == [[4, 4], [0, 4], [1, 0], [4, 4], [4, 4], [1, 4]]
    unnormalized = np.array(
        [
            model.frequencies * np.exp(compute_logits(model, context))
            for context in contexts
        ]
    )
    expected = unnormalized[np.arange(len(targets)), targets] / unnormalized.sum(axis=1)
    actual = np.exp(model.log_probabilities(contexts, targets))
    np.testing.assert_allclose(actual, expected, rtol=1e-4)


def test_large_logits_do_not_overflow(model):
    scaled_model = replace(model, parameters=np.float32(5 * model.parameters))
    for context in np.ndindex(5, 5):
        log_probs = scaled_model.log_probabilities(
            np.tile(context, (4, 1)), np.arange(4)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-3)


def test_gradient_matches_finite_differences_of_nce_loss(model):
    rng = np.random.default_rng(3)
    contexts, targets, noise = (
        rng.integers(0, 4, shape) for shape in [(2, 3, 2), (2, 3), (2, 5)]
    )

    def loss(parameters):
        total = 0
        for group, i in np.ndindex(targets.shape):
            logits = compute_logits(
                replace(model, parameters=parameters), contexts[group, i]
            )
            logits -= np.log(5)
            total += np.logaddexp(
                0, [-logits[targets[group, i]], *logits[noise[group]]]
            ).sum()
        return total

    steps = 1e-6 * np.eye(len(model.parameters))
    numerical_grad = [
        (loss(model.parameters + s) - loss(model.parameters - s)) / 2e-6 for s in steps
    ]
    np.testing.assert_allclose(
        model.gradient(contexts, targets, noise), numerical_grad, atol=1e-5
    )


def test_learns_word_order_from_training_rows_regardless_of_partitioning(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(12)]
    texts = [
        " ".join([*(words * 6)[rng.randrange(12) :], f"rare{n % 90}"])
        for n in range(200)
    ]
    rows = [
        *enumerate(texts),
        (-1, " ".join(words * 3)),
        (-2, " ".join(words[::-1] * 3)),
    ]
    settings = LanguageModelSettings(
        shortlist=13, batch_size=64, shard_tokens=3000, averagings=2
    )

    def compute_scores(docs, settings):
        scored_docs = score_with_language_model(docs, col("doc_id") < 0, settings)
        return as_pandas(scored_docs).set_index("doc_id").sort_index()

    result = compute_scores(create_documents_df(spark, rows), settings)
    assert result.base_score[-1] == pytest.approx(result.base_score[-2])
    assert result.perplexity[-1] < 3 and result.perplexity[-2] > 20
    repartitioned_docs = create_documents_df(
        spark, [*rows, (-3, "w3 w2 unseen " * 500)]
    ).repartition(5)
    rescored = compute_scores(repartitioned_docs, replace(settings, listed_tokens=13))
    pd.testing.assert_frame_equal(rescored.drop(-3), result)


def test_learns_order_of_words_outside_shortlist(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(["the"] * 9 + (words * 4)[rng.randrange(40) :]) for _ in range(200)
    ]
    # Synthetic data: one text in order, and the same words deliberately shuffled.
    rows = [
        *enumerate(texts),
        (-1, " ".join(words)),
        (-2, " ".join(rng.sample(words, 40))),
    ]
    settings = LanguageModelSettings(
        shortlist=1, listed_tokens=9, batch_size=64, averagings=2
    )
    result = score_with_language_model(
        create_documents_df(spark, rows), col("doc_id") < 0, settings
    )
    result = as_pandas(result).set_index("doc_id")
    assert result.base_score[-1] == pytest.approx(result.base_score[-2])
    assert result.perplexity[-1] < 3 and result.perplexity[-2] > 40


@pytest.mark.parametrize("vectors", [6, 100])
def test_hierarchical_softmax_sums_to_one_and_gradient_matches_finite_differences(
    vectors,
):
    tree = TokenTree(np.array([4, 1.5]), np.array([3, 8]), vectors)
    rng = np.random.default_rng(4)
    untrained = LogBilinear.untrained(
        np.array([0.5, 0.26, 0.24]), 2, 3, seed=1, tree=tree
    )
    tokens = np.arange(13)
    contexts = np.tile([7, 1], (13, 1))
    priors = [0.5, 0.26, *[0.04] * 3, *[0.015] * 8]
    np.testing.assert_allclose(
        np.exp(untrained.log_probabilities(contexts, tokens)), priors, rtol=1e-5
    )
    model = replace(untrained, parameters=rng.normal(0, 0.7, len(untrained.parameters)))
    probs = np.exp(model.log_probabilities(contexts, tokens))
    assert probs.sum() == pytest.approx(1, rel=1e-5) and len(set(probs)) == 13

    def log_prob_ratio(step):
        perturbed = replace(model, parameters=model.parameters + step)
        return np.subtract(*perturbed.log_probabilities(contexts, tokens)[[12, 3]])

    numerical_grad = [
        (log_prob_ratio(step) - log_prob_ratio(-step)) / 0.02
        for step in 0.01 * np.eye(len(model.parameters))
    ]
    token_12_grad, token_3_grad = (
        model.gradient(contexts[None, :1], *np.array([[[n]], [[0]]])) for n in (12, 3)
    )
    np.testing.assert_allclose(token_3_grad - token_12_grad, numerical_grad, atol=1e-3)


def test_shared_tree_nodes_are_looked_up_once(monkeypatch):
    tree = TokenTree(np.array([4, 1.5]), np.array([300, 2**20]), 512)
    tokens = np.arange(1000)
    unbatched_paths = [tree.paths(tokens[i : i + 1]) for i in range(0, 1000, 37)]
    lookup_sizes, original_slots = [], TokenTree.slots

    def spy_slots(self, nodes):
        lookup_sizes.append(len(nodes))
        return original_slots(self, nodes)

    monkeypatch.setattr(TokenTree, "slots", spy_slots)
    for actual, expected in zip(tree.paths(tokens), zip(*unbatched_paths)):
        np.testing.assert_array_equal(actual[::37], np.concatenate(expected))
    assert sum(lookup_sizes) < 3 * len(tokens)


@pytest.mark.parametrize(("vectors", "dimensions"), [(8, 3), (8, 4), (5000, 16)])
def test_batch_gradient_equals_sum_of_per_example_gradients(vectors, dimensions):
    tree = TokenTree(np.ones(1), np.array([3000]), vectors)
    rng = np.random.default_rng(5)
    untrained = LogBilinear.untrained(
        np.full(10, 0.1), 2, dimensions, seed=1, tree=tree
    )
    model = replace(untrained, parameters=rng.normal(0, 0.3, len(untrained.parameters)))
    tokens = rng.zipf(1.2, (1, 300)) % 3009
    noise = rng.integers(0, 10, (1, 4))
    contexts = model.contexts(tokens[0], np.array([0, 300]))[None]
    expected = sum(
        model.gradient(contexts[:, [n]], tokens[:, [n]], noise) for n in range(300)
    )
    np.testing.assert_allclose(
        model.gradient(contexts, tokens, noise), expected, atol=1e-9
    )


def test_exp_and_exp2_give_same_probabilities(model, monkeypatch):
    contexts = np.array(list(np.ndindex(5, 5)))
    results = []
    for exp_impl in [(np.exp, 1.0), (np.exp2, float(np.log(2)))]:
        monkeypatch.setattr(
            log_bilinear, "_fastest_power", lambda exp_impl=exp_impl: exp_impl
        )
        results.append(model.log_probabilities(contexts, np.arange(25) % 4))
    np.testing.assert_allclose(*results, atol=1e-5)


def full_softmax_log_probs(model, contexts, targets):
    logits = np.array(
        [compute_logits(model, context) for context in contexts]
    ) + np.log(model.frequencies)
    return logits[np.arange(len(targets)), targets] - np.logaddexp.reduce(
        logits, axis=1
    )


def test_contexts_sharing_a_token_reuse_its_exponentials(monkeypatch):
    untrained = LogBilinear.untrained(np.full(100, 0.01), 2, 4, 1)
    rng = np.random.default_rng(7)
    model = replace(untrained, parameters=rng.normal(0, 0.5, len(untrained.parameters)))
    exp_row_counts = []

    def spy_exp(logits, out):
        exp_row_counts.append(len(logits))
        return np.exp(logits, out=out)

    monkeypatch.setattr(log_bilinear, "_fastest_power", lambda: (spy_exp, 1.0))
    contexts = np.array(list(np.ndindex(100, 100)))
    targets = np.arange(10_000) % 97
    actual = model.log_probabilities(contexts, targets)
    np.testing.assert_allclose(
        actual, full_softmax_log_probs(model, contexts, targets), atol=1e-5
    )
    assert sum(exp_row_counts) <= 4 * 100


@pytest.mark.parametrize("context", [1, 2, 3, 14])
@pytest.mark.parametrize(
    ("table_rows", "spread"), [(1, 0.4), (9, 0.4), (99, 0.4), (99, 3)]
)
def test_factorized_softmax_matches_full_softmax(
    monkeypatch, context, table_rows, spread
):
    untrained = LogBilinear.untrained(np.full(40, 0.025), context, 4, 1)
    rng = np.random.default_rng(8)
    model = replace(
        untrained,
        parameters=np.float32(rng.normal(0, spread, len(untrained.parameters))),
    )
    contexts = rng.integers(0, 41, (700, context))
    targets = rng.integers(0, 40, 700)
    monkeypatch.setattr(log_bilinear, "_FACTOR_TABLE_BYTES", table_rows * 40 * 4)
    monkeypatch.setattr(log_bilinear, "_UNITS_PER_PRODUCT", 100)
    expected = full_softmax_log_probs(
        replace(model, parameters=np.float64(model.parameters)), contexts, targets
    )
    actual = model.log_probabilities(contexts, targets)
    np.testing.assert_allclose(actual, expected, atol=1e-6 * np.abs(expected).max())


@pytest.mark.parametrize("scale", [1, 2**22, 2**54, 2**60])
def test_sort_with_indices_matches_stable_argsort_at_any_magnitude(scale):
    values = np.random.default_rng(6).integers(0, 8, 100) * scale
    sorted_values, indices = sort_with_indices(values)
    assert indices.tolist() == values.argsort(kind="stable").tolist()
    assert sorted_values.tolist() == sorted(values)


def test_noise_samples_repeated_in_every_group_are_scored_once(model, monkeypatch):
    rng = np.random.default_rng(9)
    logit_counts = []
    original_sigmoid = log_bilinear.sigmoid
    contexts, targets = (rng.integers(0, 4, shape) for shape in [(2, 3, 2), (2, 3)])
    noise = np.array([[0, 3, 3, 3, 3], [1, 2, 3, 3, 3]])
    expected = model.gradient(contexts, targets, noise[:, ::-1])

    def spy_sigmoid(logits):
        logit_counts.append(logits.size)
        return original_sigmoid(logits)

    monkeypatch.setattr(log_bilinear, "sigmoid", spy_sigmoid)
    np.testing.assert_allclose(
        model.gradient(contexts, targets, noise), expected, atol=1e-12
    )
    assert sum(logit_counts) == targets.size * (1 + 3)


@pytest.mark.parametrize("spread", [0.3, 4])
def test_tokens_sharing_tree_nodes_match_unbatched_scores(monkeypatch, spread):
    tree = TokenTree(np.ones(1), np.array([3000]), 512)
    rng = np.random.default_rng(10)
    untrained = LogBilinear.untrained(np.full(10, 0.1), 2, 4, seed=1, tree=tree)
    model = replace(
        untrained,
        parameters=np.float32(rng.normal(0, spread, len(untrained.parameters))),
    )
    tokens = rng.zipf(1.2, 200) % 3009
    contexts = model.contexts(tokens, np.array([0, 200]))
    monkeypatch.setattr(log_bilinear, "_PATHS_PER_PRODUCT", 5)
    unbatched = np.ravel(
        [model.log_probabilities(contexts[[n]], tokens[[n]]) for n in range(200)]
    )
    assert np.isfinite(unbatched).all()
    batched = model.log_probabilities(contexts, tokens)
    np.testing.assert_allclose(batched, unbatched, atol=1e-6 * np.abs(unbatched).max())


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    result = as_pandas(jobs.likelihood_scores(spark, medium_dir).where("held_out"))
    assert result.score.sum() > result.base_score.sum()
    assert (result.score > result.base_score).mean() > 0.8
