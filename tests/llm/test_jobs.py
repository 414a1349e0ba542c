"""Tests for every job on edge-case and empty tables, and for exactly specified columns against SQL."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import jobs, jobs_sql
from tests.llm.corpus import build_edge_case_tables
from tests.support import assert_same_rows

LEADING_COLUMNS = {
    jobs.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    jobs.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.near_duplicates: "doc_id:bigint,class_id:bigint,is_duplicate:boolean",
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    jobs.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    jobs.toxicity_scores: "doc_id:bigint,is_toxic:boolean,toxic_score:double",
    jobs.likelihood_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    jobs.texts_without_repeats: "doc_id:bigint,text:string",
}
NULLABLE_COLUMNS = {"doc_id", "class_id", "page_id", "url", "text"}
parametrize_jobs = pytest.mark.parametrize(
    "job", LEADING_COLUMNS, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_edge_case_tables_produce_one_complete_row_per_input_row(
    spark, odd_corpus, job
):
    result = job(spark, odd_corpus)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[job]}")
    result_table = result.toArrow()
    input_rows = build_edge_case_tables()[
        "pages" if job is jobs.page_texts else "documents"
    ]
    assert Counter(result_table[0].to_pylist()) == Counter(row[0] for row in input_rows)
    assert (
        not result_table.to_pandas()
        .drop(columns=NULLABLE_COLUMNS, errors="ignore")
        .isna()
        .any(axis=None)
    )


@parametrize_jobs
def test_empty_tables_produce_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("folder", ["odd_corpus", "small_dir"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.quality_verdicts, jobs_sql.TEXT_STATISTICS, id="text_statistics"
        ),
        pytest.param(
            jobs.likelihood_scores, jobs_sql.UNIGRAM_SCORES, id="unigram_scores"
        ),
    ],
)
def test_job_matches_reference_sql(spark, request, folder, job, statement):
    corpus_dir = request.getfixturevalue(folder)
    docs = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    ids = docs["doc_id"].to_pylist()
    held_out_flags = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in ids
    ]
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        conn.register(
            "marked_documents", docs.append_column("held_out", pa.array(held_out_flags))
        )
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(job(spark, corpus_dir).select(*expected.column_names), expected)
