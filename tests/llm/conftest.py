"""Shared fixtures for test corpus folders."""

import pytest

from tests.llm.corpus import build_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
