"""Tests for spaced-seed decontamination against a brute-force search of all alignments."""

import random
import re
from itertools import combinations

import pytest

from shelfcast.llm.decontamination import (
    SeedSettings,
    find_benchmark_overlaps,
    with_contamination,
)
from tests.llm.corpus import create_documents_df, generate_text, replace_words
from tests.support import as_tuples, physical_plan


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


def find_overlaps_brute_force(doc, item, window=13, substitutions=2):
    min_matches = min(len(item), window - substitutions)
    for offset in range(-len(item), len(doc)):
        match_positions = [
            p
            for p, word in enumerate(item, offset)
            if 0 <= p < len(doc) and doc[p] == word
        ]
        windows = (
            [p for p in match_positions if start <= p < start + window]
            for start in match_positions
        )
        if overlap := [
            p for matches in windows if len(matches) >= min_matches for p in matches
        ]:
            yield min(overlap), min(overlap) - offset, max(overlap) - min(overlap) + 1


@pytest.mark.parametrize("seeds_per_block", [1_000_000, 120])
def test_overlaps_match_brute_force(spark, seeds_per_block):
    rng = random.Random(4)
    items = [generate_text(seed, size) for seed, size in enumerate([13, 8, 12, 25, 40])]
    texts = [
        replace_words(items[0], positions) for positions in combinations(range(13), 2)
    ]
    for seed in range(100, 300):
        mutated = replace_words(rng.choice(items), rng.sample(range(40), seed % 12))
        excerpt = " ".join(mutated.split()[rng.choice([0, 0, 3]) :])
        texts.append(
            f"{generate_text(seed, seed % 9)} {excerpt} {generate_text(-seed, seed % 4)} "
            * (1 + seed % 2)
        )
    expected = sorted(
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in find_overlaps_brute_force(text.split(), item.split())
    )
    tables = create_documents_df(spark, enumerate(texts)), create_benchmark_df(
        spark, items
    )
    result = find_benchmark_overlaps(
        *tables, SeedSettings(seeds_per_block=seeds_per_block)
    )
    assert as_tuples(result.drop("version")) == expected
    assert 150 < len({row[0] for row in expected}) < len(texts) - 30


def test_checks_full_text_of_each_row_using_only_spark_sql(spark):
    item = generate_text(1, 20)
    cjk_text = "春眠不覚暁処処聞啼鳥夜来風雨声"
    rows = [
        (1, f"{generate_text(2, 20_000)} {item}"),
        (1, generate_text(3, 50)),
        (2, f"引用：{cjk_text}。"),
    ]
    rows += [
        (None, item.upper().replace(" ", ",\n")),
        (None, None),
        (3, "too short to count"),
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS version", "2 AS facts", "3 AS n_items"
    )
    items = create_benchmark_df(
        spark, [item, item, cjk_text, None, "too short to count"]
    )
    result = with_contamination(docs, items)
    assert as_tuples(
        result, "doc_id", "contaminated", "n_items", "longest_overlap", "version"
    ) == [
        (None, False, 0, 0, 1),
        (None, True, 2, 20, 1),
        (1, False, 0, 0, 1),
        (1, True, 2, 20, 1),
        (2, True, 1, 15, 1),
        (3, False, 0, 0, 1),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedSettings(masks=("1111111",))
