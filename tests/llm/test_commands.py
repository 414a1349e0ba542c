"""Tests for the corpus jobs CLI."""

import os

import pytest
from pyspark.errors import AnalysisException

from shelfcast.llm import jobs
from shelfcast.llm.cli import main
from tests.support import assert_same_rows


def test_job_writes_output_and_refuses_to_overwrite(spark, odd_corpus, tmp_path):
    output_dir = str(tmp_path / "texts")
    argv = ["extract", "--corpus", odd_corpus, "--output", output_dir]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert_same_rows(spark.read.parquet(output_dir), jobs.page_texts(spark, odd_corpus))


def test_tokenizers_option_sets_tokenizer_directory(
    spark, odd_corpus, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "tokens")
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    expected = jobs.token_digests(spark, odd_corpus)
    monkeypatch.delenv("TOKENIZER_DIR")
    main(
        [
            "tokens",
            "--corpus",
            odd_corpus,
            "--output",
            output_dir,
            "--tokenizers",
            tokenizer_dir,
        ]
    )
    assert_same_rows(spark.read.parquet(output_dir), expected)
