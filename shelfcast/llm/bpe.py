"""Encode documents to token ids and decode them using a byte-level BPE tokenizer file.

Texts are normalized and pre-tokenized into words as the file specifies (``bpe_words``), and a
streaming transducer applies the merges (``bpe_transducer``). Neither encoding nor decoding
shuffles, and a task's memory usage does not grow with its input.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import slice_by_size
from shelfcast.llm.bpe_transducer import Merge, MergeTransducer
from shelfcast.llm.bpe_words import (
    PreTokenizer,
    byte_alphabet,
    find_chunk_offsets,
    special_word,
)
from shelfcast.llm.texts import (
    MEGABYTE,
    Batches,
    to_binary_column,
    get_bytes_and_offsets,
    slice_texts_by_size,
)
from shelfcast.sources import files

_BATCH_BYTES = 8 * MEGABYTE
_SYMBOLS_PER_STEP = 2**16
_IDS_PER_STEP = 2**14
_UNSUPPORTED_MODEL_OPTIONS = (
    "byte_fallback",
    "continuing_subword_prefix",
    "dropout",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("lstrip", "normalized", "rstrip", "single_word")


class BpeTokenizer:
    """A parsed ``tokenizer.json`` file with a byte-level BPE model.

    Truncation, padding and post-processing settings are ignored. Unsupported options that would
    change the output, such as dropout or words that span whitespace, raise ``ValueError``.
    """

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        model = config["model"]
        added_tokens = config.get("added_tokens") or []
        decoder_type = (config.get("decoder") or {}).get("type")
        if (
            model.get("type") != "BPE"
            or decoder_type not in (None, "ByteLevel")
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token.get(option)
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(re.search(r"\s", token["content"]) for token in added_tokens)
            or not byte_alphabet().keys() <= model["vocab"].keys()
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab = self.vocabulary = model["vocab"]
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.transducer = MergeTransducer(
            [Merge(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.decodes_bytes = decoder_type == "ByteLevel"
        self.word_rules = json.dumps(
            {**config, "model": {**model, "vocab": {}, "merges": []}}
        )
        chunks = ["One", " word,", "\n then", "\n2", "\tmore"]
        pre_tokenizer = PreTokenizer(self.word_rules)
        if pre_tokenizer.words("".join(chunks)) != list(
            chain(*map(pre_tokenizer.words, chunks))
        ):
            raise ValueError("the tokenizer's words must end where white space begins")


def load_tokenizer(spark: SparkSession, path: str) -> BpeTokenizer:
    """Load a tokenizer file from any file system accessible to the Spark session."""
    return BpeTokenizer(files.read_text(spark, path))


def with_token_ids(
    docs: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids``, an array of token ids for each full text.

    Special tokens are recognized in the text but never inserted. Null and empty texts produce
    an empty array. Rows are encoded independently, so duplicates are preserved.
    """
    return _with_encoding(
        docs, tokenizer, text_col, "token_ids array<int>", lambda ids: [ids]
    )


def with_round_trip(
    docs: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_text` in a single pass.

    Uses one worker per task. Adds ``decoded`` and ``packed_ids``, the token ids packed as
    little-endian unsigned 32-bit integers.
    """
    decoder = Decoder(tokenizer)

    def decode_and_pack(id_lists: pa.ListArray) -> list[pa.Array]:
        packed = to_binary_column(
            id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()
        )
        return [decoder.decode(id_lists), packed]

    return _with_encoding(
        docs, tokenizer, text_col, "decoded string, packed_ids binary", decode_and_pack
    )


def with_decoded_text(
    df: DataFrame, tokenizer: BpeTokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each array of token ids.

    Special tokens are kept. If the file has no decoder, the token strings are joined with spaces.
    Null and empty arrays produce an empty string, null and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = Decoder(tokenizer)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return df.withColumn("decoded", decode(col(token_ids_col)))


class Encoder:
    """Encodes texts as token ids. Duplicate chunks and words in a batch are encoded only once."""

    def __init__(self, tokenizer: BpeTokenizer) -> None:
        self._cutter = PreTokenizer(tokenizer.word_rules)
        self._transducer = tokenizer.transducer
        byte_chars = sorted(byte_alphabet(), key=byte_alphabet().get)
        vocab = tokenizer.vocabulary
        self._inner_symbols, self._last_symbols = (
            np.array([vocab[char + suffix] for char in byte_chars], np.int32)
            for suffix in ("", tokenizer.word_end)
        )
        self._special_words = pa.array(
            list(map(special_word, tokenizer.special_ids)), pa.binary()
        )
        special_ids = np.array(list(tokenizer.special_ids.values()), np.int32)
        self._special_tokens = to_binary_column(
            special_ids, np.arange(len(special_ids) + 1)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        chunk_offsets = find_chunk_offsets(data, text_offsets)
        chunks = to_binary_column(data, chunk_offsets).dictionary_encode()
        words = self._cutter.cut(chunks.dictionary.cast(pa.string()))
        ids_by_word = self._word_tokens(words.values)
        ids_by_chunk = to_binary_column(
            *_flatten_token_ids(ids_by_word, words.offsets.to_numpy())
        )
        ids, offsets = _flatten_token_ids(
            ids_by_chunk.take(chunks.indices), chunk_offsets.searchsorted(text_offsets)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _word_tokens(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as bytes."""
        num_special = len(self._special_words)
        distinct = pa.concat_arrays([self._special_words, words]).dictionary_encode()
        regular_words = distinct.dictionary[num_special:]
        encoded = [self._special_tokens]
        for batch_slice in slice_by_size(
            pc.binary_length(regular_words).to_numpy(), _SYMBOLS_PER_STEP
        ):
            data, offsets = get_bytes_and_offsets(regular_words[batch_slice])
            symbols = self._inner_symbols[data]
            last_indices = offsets[1:] - 1
            symbols[last_indices] = self._last_symbols[data[last_indices]]
            encoded.append(to_binary_column(*self._transducer.encode(symbols, offsets)))
        return pa.concat_arrays(encoded).take(distinct.indices[num_special:])


class Decoder:
    """Decodes a stream of token ids into text."""

    def __init__(self, tokenizer: BpeTokenizer) -> None:
        vocab = {**tokenizer.vocabulary, **tokenizer.special_ids}
        alphabet = byte_alphabet()
        self._separator = b"" if tokenizer.decodes_bytes else b" "
        self._unknown = max(vocab.values()) + 1
        bytes_by_id = [b""] * (self._unknown + 1)
        for token, token_id in vocab.items():
            is_byte_level = tokenizer.decodes_bytes and alphabet.keys() >= set(token)
            token_bytes = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
            bytes_by_id[token_id] = self._separator + token_bytes
        self._spellings = pa.array(bytes_by_id, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into a string."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        data = bytearray()
        offsets = [0]
        for start, end in pairwise(id_lists.offsets.to_pylist()):
            for text in self.stream(_iter_id_slices(ids[start:end])):
                data += text.encode()
            offsets.append(len(data))
        return to_binary_column(np.frombuffer(data, np.uint8), np.array(offsets)).view(
            pa.string()
        )

    def stream(self, id_batches: Iterable[np.ndarray]) -> Iterator[str]:
        """Incrementally decode each batch of ids, then flush any buffered bytes.

        The only state between batches is an incomplete UTF-8 character (at most three bytes) and
        whether the first token, which has no leading separator, has been emitted.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        skip_bytes = len(self._separator)
        for ids in id_batches:
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            data, _ = get_bytes_and_offsets(self._spellings.take(lookup_ids))
            yield utf8_decoder.decode(data[skip_bytes:].tobytes())
            skip_bytes = 0 if len(data) else skip_bytes
        yield utf8_decoder.decode(b"", final=True)


def _with_encoding(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str,
    schema: str,
    derive_columns: Callable[[pa.ListArray], list[pa.Array]],
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``derive_columns`` from each batch's token ids."""
    added_schema = StructType.fromDDL(schema)
    base_df = docs.drop(*added_schema.names)
    # Use positional column names, since Spark parses a dot in a name as nested field access.
    renamed_df = base_df.toDF(*map(str, range(len(base_df.columns))))
    text_index = base_df.columns.index(text_col)
    output_schema = StructType([*renamed_df.schema, *added_schema])

    def encode(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer)
        for batch in batches:
            texts = batch.column(text_index).cast(pa.string()).fill_null("")
            for batch_slice in slice_texts_by_size(texts, _BATCH_BYTES):
                derived = derive_columns(encoder.encode(texts[batch_slice]))
                yield pa.record_batch(
                    [*batch[batch_slice].columns, *derived], names=output_schema.names
                )

    return renamed_df.mapInArrow(encode, output_schema).toDF(
        *base_df.columns, *added_schema.names
    )


def _flatten_token_ids(
    packed_ids: pa.Array, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed column's flattened token ids and the token offsets of each group of rows."""
    data, byte_offsets = get_bytes_and_offsets(packed_ids)
    ids = data.view(np.int32)
    return ids, byte_offsets[row_offsets] // ids.itemsize


def _iter_id_slices(ids: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ids[start : start + _IDS_PER_STEP]
        for start in range(0, len(ids), _IDS_PER_STEP)
    )
