"""Tests that counts and lookups on encoded word keys match those on plain strings."""

from collections import Counter

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfcast.llm.word_keys import count_words, look_up_words

# Synthetic words near the key length boundary, with null bytes and multibyte characters.
TEXT_FRAGMENTS = ["a", "b", "abcdef", "\0", "é", " ", "😀", " ", " ", "\n", "\t"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 3))
@example(["abcdefg abcdefgh abcdefgi a\0 a " * 20_000, "", "abcdefgh b"], 2)
def test_word_counts_and_indices_match_string_reference(texts, step):
    column = pa.array(["left out", *texts])[1:]
    words_by_doc = [[word.decode() for word in text.encode().split()] for text in texts]
    expected = Counter(word for words in words_by_doc for word in words)
    distinct_words, counts = count_words(column)
    assert sorted(zip(distinct_words.to_pylist(), counts)) == sorted(expected.items())

    vocab = [*expected, ""][1::step]
    tokens = [word for words in words_by_doc for word in (*words, "")]
    indices, offsets, oov_words = look_up_words(column, pa.array(vocab, pa.string()))
    assert indices.tolist() == [
        vocab.index(word) if word in vocab else -1 for word in tokens
    ]
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(words) + 1 for words in words_by_doc
    ]
    assert oov_words.to_pylist() == [word for word in tokens if word not in vocab]
