"""Pre-tokenization: split texts into the words that BPE merges are applied to."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from shelfcast.llm.texts import is_white_space

# Non-ASCII whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Latin, Greek, Cyrillic, punctuation, kana and Han characters that are unchanged by NFC and have
# the same character class and lowercase mapping in every Unicode library.
UNICODE_STABLE_CHARACTERS = "\t\n\r -~¡-įı-ɏΑ-ΡΣ-ώЀ-ҁ‐-‧ぁ-ゖァ-ヺ一-龥"
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE = {"type": "Lowercase"}


class PreTokenizer:
    """Applies a tokenizer file's normalizer, pre-tokenizer and special tokens.

    Calling the ``tokenizers`` library for every chunk is slow. If the rules reduce to lowercasing
    and a single regex, chunks containing only Unicode-stable characters take a fast path that
    applies the regex directly.
    """

    def __init__(self, rules: str) -> None:
        config = json.loads(rules)
        hf_tokenizer = Tokenizer.from_str(rules)
        self._normalize = (
            str
            if hf_tokenizer.normalizer is None
            else hf_tokenizer.normalizer.normalize_str
        )
        self._pre_tokenize = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._to_bytes = {ord(char): byte for char, byte in byte_alphabet().items()}
        self._specials = [
            token["content"] for token in config.get("added_tokens") or []
        ]
        longest_first = map(regex.escape, sorted(self._specials, key=len, reverse=True))
        self._split_specials = regex.compile(
            f"({'|'.join(longest_first) or '(?!)'})"
        ).split
        self._normalizers = _get_rule_steps(config.get("normalizer"), "normalizers")
        self._pattern = _extract_word_pattern(
            _get_rule_steps(config["pre_tokenizer"], "pretokenizers")
        )
        fast_path_normalizers = ({"type": "NFC"}, _COLLAPSE_SPACES, _LOWERCASE)
        if any(step not in fast_path_normalizers for step in self._normalizers):
            self._pattern = None

    def words(self, text: str) -> list[bytes]:
        """Split any text into words. Each special token is a separate word prefixed with 0xFF."""
        words = []
        for index, part in enumerate(self._split_specials(text)):
            if index % 2:
                words.append(special_word(part))
            elif part:
                pre_tokens = self._pre_tokenize(self._normalize(part))
                words += [
                    word.translate(self._to_bytes).encode("latin-1")
                    for word, _ in pre_tokens
                ]
        return words

    def cut(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, with the same result as :meth:`words`."""
        list_type = pa.list_(pa.binary())
        if self._pattern is None:
            return pa.array(
                map(self.words, _to_numpy_strings(chunks)), list_type, size=len(chunks)
            )
        needs_fallback = pc.match_substring_regex(
            chunks, f"[^{UNICODE_STABLE_CHARACTERS}]"
        )
        for special_token in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        fast_chunks = chunks.filter(pc.invert(needs_fallback))
        fallback_chunks = chunks.filter(needs_fallback)
        if _COLLAPSE_SPACES in self._normalizers:
            fast_chunks = pc.replace_substring_regex(
                fast_chunks, r"\s\s+|[\t\n\r]", " "
            )
        if _LOWERCASE in self._normalizers:
            fast_chunks = pc.utf8_lower(fast_chunks)
        parts = [
            pa.array(
                map(self._pattern.findall, _to_numpy_strings(fast_chunks)),
                list_type,
                size=len(fast_chunks),
            ),
            pa.array(
                map(self.words, _to_numpy_strings(fallback_chunks)),
                list_type,
                size=len(fallback_chunks),
            ),
        ]
        order = np.argsort(np.asarray(needs_fallback), kind="stable")
        return pa.concat_arrays(parts).take(np.argsort(order, kind="stable"))


def special_word(content: str) -> bytes:
    """Encode a special token as a word prefixed with 0xFF, which never occurs in valid UTF-8."""
    return b"\xff" + content.encode()


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {**{chr(byte): byte for byte in _PRINTABLE_BYTES}, **remapped}


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets that never split a word.

    Chunks start at text boundaries and at whitespace runs that begin with an ASCII character.
    """
    is_space = is_white_space(data)
    starts = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:], "big") for space in _UNICODE_SPACES
    ]
    follows_space = np.isin(
        data[starts - 2].astype(np.int32) * 256 + data[starts - 1], space_suffixes
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts[~follows_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_numpy_strings(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _get_rule_steps(rule: dict | None, steps_key: str) -> list[dict]:
    return [] if rule is None else rule.get(steps_key, [rule])


def _extract_word_pattern(steps: list[dict]) -> regex.Pattern | None:
    """Return the word regex if the steps only extract and byte-encode its matches, else None."""
    if [step["type"] for step in steps] != ["Split", "ByteLevel"]:
        return None
    split, byte_level = steps
    keeps_matches = split["invert"] and split["behavior"] == "Removed"
    only_maps_bytes = (
        not byte_level.get("use_regex", True) and not byte_level["add_prefix_space"]
    )
    if not (keeps_matches and only_maps_bytes and "Regex" in split["pattern"]):
        return None
    pattern = regex.compile(split["pattern"]["Regex"])
    return None if pattern.groups else pattern
