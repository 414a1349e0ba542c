"""Tests for weighted MinHash deduplication against exact pairwise similarity."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfcast.llm.components import connected_components
from shelfcast.llm.near_dedup import MinHashSettings, cluster_near_duplicates
from shelfcast.llm.tables import with_group_aggregates
from shelfcast.llm.weighted_minhash import (
    WeightedJaccardScorer,
    SparseVectors,
    compute_signatures,
)
from tests.llm.corpus import create_documents_df, generate_text, replace_words
from tests.support import as_tuples, session_settings


def cluster_duplicates_brute_force(rows):
    """Return, for each row, the lowest id in its connected component of the similarity graph."""
    shingles = {}
    for text in {text or "" for _, text in rows}:
        words = text.lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingles[text] = Counter(tuple(words[start : start + 5]) for start in starts)
    doc_freqs = Counter(shingle for counts in shingles.values() for shingle in counts)
    discounted_freqs = Counter()
    for counts in filter(None, shingles.values()):
        estimated_copies = sorted((doc_freqs[key] for key in counts), reverse=True)[
            len(counts) // 3
        ]
        discounted_freqs.update(dict.fromkeys(counts, Fraction(1, estimated_copies)))
    rounded_freqs = {
        key: max(1, math.floor(freq + Fraction(1, 2)))
        for key, freq in discounted_freqs.items()
    }
    idf = {
        key: 1 + math.log((1 + len(shingles)) / (1 + n))
        for key, n in rounded_freqs.items()
    }
    clusters = {text: {text} for text in shingles}
    for (left_text, left_counts), (right_text, right_counts) in combinations(
        shingles.items(), 2
    ):
        if not left_counts.keys().isdisjoint(right_counts):
            multisets = left_counts & right_counts, left_counts | right_counts
            intersection, union = (
                sum(n * idf[key] for key, n in multiset.items())
                for multiset in multisets
            )
            if intersection / union >= 0.8:
                merged = clusters[left_text] | clusters[right_text]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        min(i for i, other in rows if (other or "") in clusters[text or ""])
        for _, text in rows
    ]


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(), MinHashSettings(block_bytes=20_000, tile_shingles=1_500)],
)
def test_clusters_match_brute_force(spark, settings):
    rng = random.Random(7)
    texts = [generate_text(seed, 60) for seed in range(100, 130)]
    for seed, n_copies in enumerate([70, 12, 5, 2, 2]):
        for _ in range(n_copies):
            positions = rng.sample(range(0, 150, 6), rng.randint(0, 5))
            texts.append(replace_words(generate_text(seed, 150), positions))
    texts += [
        replace_words(generate_text(9, 120), range(0, end, 6))
        for end in range(0, 120, 6)
    ]
    texts += [None, "", " ", "Two words", "two  WORDS", "two"]
    texts += ["a b " * 50, "a b " * 55, "a b " * 99]
    texts += [texts[0]] * 90
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    expected = [
        (i, min_id, i != min_id)
        for (i, _), min_id in zip(rows, cluster_duplicates_brute_force(rows))
    ]
    result = cluster_near_duplicates(create_documents_df(spark, rows), settings)
    assert as_tuples(result.drop("version")) == sorted(expected)


def test_downweights_boilerplate_without_splitting_large_cluster(spark):
    # Synthetic data: copies with two words changed, and pages that end in the same footer.
    original = generate_text(1, 200)
    footer = generate_text(2, 50)
    rng = random.Random(3)
    edit_positions = (rng.sample(range(200), 2) for _ in range(300))
    copies = [
        replace_words(original, positions, f"edit{n}x")
        for n, positions in enumerate(edit_positions)
    ]
    pages = [f"{generate_text(seed, 150)} {footer}" for seed in range(10, 110)]
    rows = list(enumerate([original, *copies, *pages, generate_text(10, 150)]))
    result = cluster_near_duplicates(
        create_documents_df(spark, rows), MinHashSettings(block_bytes=100_000)
    )
    expected = [*[0] * 301, *range(301, 401), 301]
    assert as_tuples(result, "doc_id", "class_id") == list(enumerate(expected))


def test_signature_collision_rate_matches_weighted_jaccard():
    rng = np.random.default_rng(1)
    shingles = rng.integers(0, 2**63, 60).astype(np.uint64)
    weights = rng.uniform(1, 30, 60)
    vectors = SparseVectors(
        np.concatenate([shingles[:50], shingles[:50], shingles[10:], shingles[50:]]),
        np.concatenate([weights[:50], weights[:50] * 1.25, weights[:50], weights[50:]]),
        np.array([0, 50, 100, 150, 160]),
    )
    similarities = WeightedJaccardScorer(vectors).similarities(0, np.array([1, 2, 3]))
    signatures = compute_signatures(vectors, 4000)
    assert similarities[[0, 2]] == pytest.approx([0.8, 0])
    assert (signatures[:, 1:] == signatures[:, :1]).mean(axis=0) == pytest.approx(
        similarities, abs=0.025
    )


def test_long_shuffled_path_forms_one_component(spark):
    path = random.Random(2).sample(range(10, 50), 40)
    edges = spark.createDataFrame([*zip(path, path[1:]), (2, 1), (1, 2), (5, 5)])
    components = connected_components(edges.toDF("node", "partner").coalesce(1))
    assert as_tuples(components) == [
        (1, 1),
        (2, 1),
        *((node, 10) for node in range(10, 50)),
    ]


def test_skewed_key_is_spread_across_partitions_without_aqe(spark):
    large_table_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, large_table_conf):
        skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
        joined_df = with_group_aggregates(
            skewed_df, "key", "id", F.count("*").alias("size")
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("size"))
            .collect()
        )
    assert all(count < 2_000 and size == 10_000 for _, count, size in partition_stats)
