"""End-to-end tests for the five-stage pipeline on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from shelfcast.llm.jobs import read_corpus_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    build_edge_case_tables,
    generate_text,
    replace_words,
    write_corpus,
)
from tests.support import executor_losses


@pytest.mark.parametrize("losses", [0, 30])
def test_applies_every_stage_and_leaves_clean_documents_unchanged(
    spark, tmp_path, losses
):
    tables = build_edge_case_tables()
    footer = generate_text(50, 9)
    passage = generate_text(51, 80)
    cases = {
        100: generate_text(52, 200),
        101: generate_text(52, 200),
        102: replace_words(generate_text(52, 200), [90]),
        103: f"{generate_text(53, 60)}\n{footer}",
        104: f"{footer}\n{generate_text(54, 60)}",
        105: footer,
        106: f"{generate_text(55, 70)} {passage}",
        107: f"{generate_text(56, 70)} {passage} {generate_text(57, 9)}",
        108: f"{generate_text(58, 90)} {replace_words(generate_text(59, 30), [7, 15, 23])}",
    }
    tables["documents"] += [
        (n, text, "aa", "web", len(text)) for n, text in cases.items()
    ]
    tables["benchmark"].append((9, generate_text(59, 30)))
    corpus_dir = write_corpus(tmp_path, **tables)
    with executor_losses(spark, losses):
        result = corpus_pipeline.run(spark, corpus_dir)
    assert result.columns == [
        *read_corpus_table(spark, corpus_dir, "documents").columns,
        "token_ids",
    ]

    rows = result.collect()
    texts = [row.text for row in rows]
    retained_by_id = {row.doc_id: row for row in rows if row.doc_id in cases}
    assert set(retained_by_id) == {100, 103, 104, 106, 107}
    assert all(
        retained_by_id[doc_id].text == cases[doc_id] for doc_id in (100, 103, 106)
    )
    assert (
        retained_by_id[104].text == generate_text(54, 60)
        and passage not in retained_by_id[107].text
    )
    assert all(row.n_chars == len(row.text) for row in retained_by_id.values())
    contaminated_seeds = (5, 6)
    for seed in (*range(1, 21), 30, 31):
        assert texts.count(generate_text(seed, 40)) == (seed not in contaminated_seeds)
    assert generate_text(0, 30_000) in texts and not {None, "", "12 34 !!"} & set(texts)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
    assert all(
        row[name] == name
        for row in rows
        for name in (*CONFLICTING_COLUMNS, "removed", "lang_pred")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table_and_all_null_row(spark, empty_corpus, name, stage):
    empty_df = read_corpus_table(spark, empty_corpus, "documents")
    assert stage(spark, empty_df, empty_corpus).collect() == []
    null_df = spark.createDataFrame([[None] * len(empty_df.columns)], empty_df.schema)
    result = stage(spark, null_df, empty_corpus)
    assert result.columns[: len(empty_df.columns)] == empty_df.columns
    assert [row.text for row in result.collect()] == [None] * (name != "language_id")
