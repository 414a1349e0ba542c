"""Tests for line deduplication against a Python reference, and for in-line passage removal."""

import random
import re

import pytest
from pyspark.sql.functions import col

from shelfcast.llm.substring_dedup import UnitSettings, remove_duplicate_substrings
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import as_tuples


def remove_ranges(text, ranges):
    return "".join(
        c for i, c in enumerate(text) if not any(a <= i < b for a, b in ranges)
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_keeps_only_first_occurrence_of_each_line(spark, partitions):
    rng = random.Random(3)
    lines = [
        "",
        " ",
        "too short",
        *(generate_text(n, 5 + n % 4, "abcé😀ⱥ") for n in range(60)),
    ]
    transforms = (
        str,
        str.upper,
        lambda line: f" {line}\r",
        lambda line: line.replace(" ", "\t "),
    )
    texts = [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(lines, k=n % 6))
        for n in range(70)
    ]
    seen, expected = set(), [""] * len(texts)
    for doc_id, text in enumerate(texts):
        for line in re.findall(r"[^\n]*\n?", text):
            words = tuple(line.lower().split())
            expected[doc_id] += line * (len(words) < 5 or words not in seen)
            seen.add(words)
    docs_df = create_documents_df(
        spark, rng.sample(list(enumerate(texts)), 70)
    ).repartition(partitions)
    actual = sorted(
        remove_duplicate_substrings(docs_df, UnitSettings(passage_words=None)).collect()
    )
    assert [row.text for row in actual] == expected
    assert [
        remove_ranges(text, row.removed) for text, row in zip(texts, actual)
    ] == expected
    assert all(
        a.end < b.start for row in actual for a, b in zip(row.removed, row.removed[1:])
    )


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_deduplicates_short_lines_at_document_frequency_threshold(spark, partitions):
    def build_text(doc_id, is_deduplicated):
        boilerplate = "All rights reserved.\n" + "Log in\n" * (doc_id < 10)
        return (
            boilerplate * (not is_deduplicated)
            + "Yes.\nYes.\n" * (doc_id < 9)
            + f"\n{generate_text(doc_id, 8)}"
        )

    doc_ids = [*range(29), 8, 8]
    docs_df = create_documents_df(
        spark, [(n, build_text(n, False)) for n in doc_ids]
    ).repartition(partitions)
    actual = as_tuples(remove_duplicate_substrings(docs_df), "doc_id", "text")
    assert sorted(actual) == sorted((n, build_text(n, n > 0)) for n in doc_ids)


def test_deduplicates_lines_without_spaces_at_character_threshold(spark):
    line = "".join(map(chr, range(0x4E00, 0x4E00 + 40)))
    texts = [f"{line}\n{line[1:]}\n{doc_id}" for doc_id in range(2)]
    actual = as_tuples(
        remove_duplicate_substrings(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert actual == [(0, texts[0]), (1, f"{line[1:]}\n1")]


def test_removes_only_duplicate_passages_within_lines(spark):
    passage_lengths, rows = [35, 50, 51, 60, 200], []
    for doc_id in range(40):
        passage = generate_text(doc_id % 10, passage_lengths[doc_id % 5], "qrstuvwxyzé")
        prefix = generate_text(100 + doc_id, 20_000 if doc_id == 39 else doc_id)
        rows.append((doc_id, f"{prefix} {passage} {generate_text(200 + doc_id, 7)}"))
    for (doc_id, text), row in zip(
        rows,
        sorted(remove_duplicate_substrings(create_documents_df(spark, rows)).collect()),
    ):
        if doc_id < 10 or passage_lengths[doc_id % 5] < 36:
            assert (row.text, row.removed) == (text, [])
        else:
            ((start, end),) = row.removed
            assert row.text == text[:start] + text[end:]
            assert not re.search("[a-p]", text[start:end])
            assert len(text[start:end].split()) >= max(
                36, passage_lengths[doc_id % 5] - 28
            )


def test_custom_rank_handles_ties_and_duplicate_rows(spark):
    line = generate_text(1, 8)
    tied_line = generate_text(2, 8)
    rows = [(1, line), (2, line), (2, line), (None, line), (3, None), (4, "")]
    rows += [(5, f"{tied_line}\na"), (5, f"{tied_line}\nb")]
    docs_df = (
        create_documents_df(spark, rows)
        .selectExpr("*", "7 AS version", "8 AS removed")
        .repartition(4)
    )
    actual = as_tuples(
        remove_duplicate_substrings(docs_df, rank=-col("doc_id")),
        "doc_id",
        "text",
        "version",
    )
    expected = [(None, ""), (1, ""), (2, line), (2, line), (3, None), (4, "")]
    assert actual[:6] == [(*row, 7) for row in expected]
    assert sorted(tied_line in text for _, text, _ in actual[6:]) == [False, True]
