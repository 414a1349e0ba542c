"""Test the streaming BPE encoder and decoder against ``tokenizers`` and a naive merge loop."""

import json
import random
import re
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.bpe import (
    BpeTokenizer,
    Decoder,
    Encoder,
    with_decoded_text,
    with_token_ids,
)
from shelfcast.llm.bpe_transducer import Merge, MergeTransducer
from shelfcast.llm.bpe_words import UNICODE_STABLE_CHARACTERS
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_CHARACTERS = " \n\t\xa0\u2003\u0301'sΣa1."


def read_tokenizer_file(name: str) -> str:
    return Path(jobs.resolve_tokenizer_path(name).removeprefix("file://")).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module", params=[jobs.BPE_FILE, LOSSLESS_TOKENIZER_FILE])
def coders(request):
    tokenizer = BpeTokenizer(read_tokenizer_file(request.param))
    return (
        Encoder(tokenizer),
        Decoder(tokenizer),
        Tokenizer.from_str(read_tokenizer_file(request.param)),
    )


def assert_matches_reference_tokenizer(coders, texts):
    encoder, decoder, reference = coders
    for text, ids in zip(
        texts, encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ):
        assert ids == reference.encode(text, add_special_tokens=False).ids
        decoded = "".join(decoder.stream(np.array_split(np.array(ids, int), 7)))
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_matches_reference_on_edge_cases_and_words_exceeding_lookahead(coders):
    long_word = generate_text(1, 1500, "etaoinshré").replace(" ", "")
    assert_matches_reference_tokenizer(
        coders, [*EDGE_CASE_TEXTS[1:], long_word, "!" * 9001, "ha" * 4999 + "h"]
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n\t\xa0 ́'sΣa1.") | st.characters(codec="utf-8"))
    )
)
def test_matches_reference_on_arbitrary_text(coders, texts):
    assert_matches_reference_tokenizer(coders, texts)


def test_matches_reference_on_mixed_whitespace_marks_and_letters(coders):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=size % 30)) for size in range(1000)
    ]
    assert_matches_reference_tokenizer(coders, texts)


def test_matches_reference_on_unicode_stable_characters(coders):
    stable_chars = re.findall(
        f"[{UNICODE_STABLE_CHARACTERS}]", "".join(map(chr, range(0xD000)))
    )
    assert_matches_reference_tokenizer(
        coders, [f"a{c}{c}1{c}.{c}'s" for c in stable_chars]
    )


def encode_with_transducer(transducer, word):
    return transducer.encode(np.array(word), np.array([0, len(word)]))[0].tolist()


def apply_merges_in_order(merges, symbols):
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            result.append(symbol)
            if result[-2:] == [left, right]:
                result[-2:] = [merged]
        symbols = result
    return symbols


def test_transducer_matches_naive_bpe_on_random_merge_lists():
    for seed in range(300):
        rng, pairs = random.Random(seed), {}
        while len(pairs) < 2 + seed % 15:
            pairs.setdefault(
                tuple(rng.choices(range(3 + len(pairs)), k=2)), 3 + len(pairs)
            )
        merges = [Merge(*pair, merged) for pair, merged in pairs.items()]
        word = rng.choices(range(3), k=60)
        assert encode_with_transducer(
            MergeTransducer(merges, stride=1), word
        ) == apply_merges_in_order(merges, word)


def test_lookahead_is_minimal_for_merge_chain():
    merges = [Merge(left, left + 1, 100 + left) for left in reversed(range(9))]
    transducer = MergeTransducer(merges, stride=1)
    assert transducer.lookahead == 9
    assert (
        apply_merges_in_order(merges, range(9))[0]
        != apply_merges_in_order(merges, range(10))[0]
    )
    for padding in range(2 * transducer.capacity):
        word = [50] * padding + [*range(10), *range(9), *range(10)]
        assert encode_with_transducer(transducer, word) == apply_merges_in_order(
            merges, word
        )


def test_emits_tokens_before_end_of_word():
    transducer = MergeTransducer([Merge(0, 0, 1), Merge(1, 1, 2)], stride=100)
    long_word = np.broadcast_to(np.int32(0), 2**50)
    _, tokens = next(transducer.stream(long_word, np.array([0, len(long_word)])))
    assert tokens.tolist() == [2] * 25


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="before one of its parts"):
        MergeTransducer([Merge(3, 0, 2), Merge(0, 1, 3)])
    config = json.loads(read_tokenizer_file(LOSSLESS_TOKENIZER_FILE))
    with pytest.raises(ValueError, match="plain byte-level"):
        BpeTokenizer(
            json.dumps({**config, "model": {**config["model"], "dropout": 0.1}})
        )
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="white space"):
        BpeTokenizer(json.dumps(config))


def test_decoder_matches_reference_on_invalid_utf8_and_unknown_ids(coders):
    _, decoder, reference = coders
    ids = [70_000, *random.Random(3).choices([*range(256), 60_000], k=400)]
    decoded = "".join(decoder.stream(np.array([token_id]) for token_id in ids))
    assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_lossless_tokenizer_round_trips_text(spark):
    tokenizer = BpeTokenizer(read_tokenizer_file(LOSSLESS_TOKENIZER_FILE))
    docs_df = create_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "日本語 😀 " * 5000])
    )
    encoded_df = with_token_ids(
        docs_df.selectExpr("*", "1 AS token_ids", "2 AS decoded"), tokenizer
    )
    nulls_df = spark.sql(
        "SELECT -1, NULL, 2, explode(array(NULL, array(CAST(NULL AS int))))"
    )
    for row in with_decoded_text(encoded_df.union(nulls_df), tokenizer).collect():
        assert row.decoded == (row.text or "")


@pytest.mark.parametrize("folder", ["odd_corpus", "small_dir"])
def test_token_digests_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    reference = Tokenizer.from_str(read_tokenizer_file(jobs.BPE_FILE))
    expected = set()
    for row in pq.read_table(f"{path}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.add(
            (row["doc_id"], len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert set(jobs.token_digests(spark, path).collect()) == expected
