"""Score documents by their likelihood under a language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words plus one end token. A log-bilinear model predicts
each token from the preceding ones: the most frequent tokens directly, and the rest by hierarchical
softmax over a tree that grows with the vocabulary. One leaf represents all out-of-vocabulary (OOV)
tokens, so every token of an open vocabulary gets a probability and the probabilities sum to 1.

All training tokens are counted and trained on. Tasks train model replicas on fixed-size shards, and
Spark averages their parameters after each of several rounds (McDonald, Hall and Mann, 2010).
The vocabulary stays distributed: a bounded number of the most frequent tokens is sent to the tasks,
and the rest, none of which is frequent in training, are resolved with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
)

from shelfcast.llm.arrays import sizes_to_offsets, segment_sums, duplicate_mask
from shelfcast.llm.log_bilinear import LogBilinear
from shelfcast.llm.tables import (
    select_versioned_documents,
    materialize_and_clean_shuffle,
)
from shelfcast.llm.texts import (
    MEGABYTE,
    Batches,
    split_batches,
    to_binary_column,
    get_bytes_and_offsets,
    with_computed_columns,
)
from shelfcast.llm.token_tree import TokenTree
from shelfcast.llm.word_keys import count_words, look_up_words

# Words are never empty, so the empty string can mark the end of a text.
END_TOKEN = ""
# Additive smoothing applied to every token count, including that of the OOV token.
SMOOTHING = 0.5
_COUNTING_BYTES = 32 * MEGABYTE
_ENCODING_BYTES = 16 * MEGABYTE
# Larger scoring batches reuse more work, because more of their contexts share a token.
_SCORING_BYTES = 12 * MEGABYTE
_PARAMETERS_PER_CHUNK = 4096
# monotonically_increasing_id stores the row index in this many low bits, and the partition ID above.
_ROW_BITS = 33
_PASSTHROUGH_COLUMNS = ("doc_id", "version", "held_out", "is_repeat")
_ENCODED_SCHEMA = (
    "doc_id long, version long, held_out boolean, is_repeat boolean, ranks binary"
)


@dataclass(frozen=True)
class LanguageModelSettings:
    """Language model hyperparameters and execution settings.

    Attributes:
        shortlist: Maximum number of tokens predicted directly instead of through the tree.
        context: Number of preceding tokens used for each prediction.
        dimensions: Embedding size.
        noise_samples: Number of noise samples contrasted with each target.
        batch_size: Tokens per gradient step.
        learning_rate: Initial Adagrad learning rate; it decays after each averaging round.
        averagings: Number of parameter averaging rounds in the single training epoch.
        shard_tokens: Number of tokens each replica trains on per round.
        listed_tokens: Maximum number of vocabulary entries sent to each task. Does not affect results.
        seed: Random seed for initialization, token shuffling and noise sampling.
        tree_vectors: Maximum number of embeddings for the tree's tokens as context, and for its
            internal nodes. In a larger tree the rarer ones share embeddings by hashing; each token
            still has a unique path.
    """

    shortlist: int = 1023
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 16
    batch_size: int = 2048
    learning_rate: float = 0.1
    averagings: int = 4
    shard_tokens: int = 1_000_000
    listed_tokens: int = 400_000
    seed: int = 42
    tree_vectors: int = 2**17

    def __post_init__(self) -> None:
        if not 1 <= self.shortlist <= min(self.listed_tokens, 2**16 - 2):
            raise ValueError(
                "shortlist must be at least 1, and at most 65,534 and listed_tokens"
            )
        if min(self.context, self.tree_vectors) < 1:
            raise ValueError("context and tree_vectors must be at least 1")


@dataclass(frozen=True, eq=False)
class _Vocabulary:
    """The most frequent ``tokens`` in rank order, and a histogram of all token counts.

    ``counts`` holds the distinct counts in descending order, ending with 0 for the OOV token.
    ``sizes`` holds the number of tokens with each count.
    """

    tokens: pa.Array
    counts: np.ndarray
    sizes: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def unseen(self) -> int:
        return int(self.sizes.sum()) - 1

    @property
    def rank_type(self) -> np.dtype:
        return np.min_scalar_type(self.unseen)

    @property
    def frequencies(self) -> np.ndarray:
        return (self.counts + SMOOTHING) / (self.total + SMOOTHING * (self.unseen + 1))

    def log_frequencies(self, ranks: np.ndarray) -> np.ndarray:
        """Return the log10 frequency of each rank. Most ranks are low, so those use a lookup table."""
        bucket_ends = self.sizes.cumsum()[:-1]
        log_freqs = np.log10(self.frequencies)
        low_ranks = np.arange(len(ranks) // 8 + 1)
        result = log_freqs[bucket_ends.searchsorted(low_ranks, side="right")].take(
            ranks, mode="clip"
        )
        high_rank_idx = np.flatnonzero(ranks >= len(low_ranks))
        result[high_rank_idx] = log_freqs[
            bucket_ends.searchsorted(ranks[high_rank_idx], side="right")
        ]
        return result

    def read_ranks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = get_bytes_and_offsets(column)
        return data.view(self.rank_type), byte_offsets // self.rank_type.itemsize


def score_with_language_model(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability of the text under a smoothed unigram
    baseline), ``score`` (log10 probability under the model) and the model's ``perplexity``.

    A null text is treated as empty and contains only the end token. A null ``held_out`` is treated
    as false. Rows with the same ID and text are all counted and scored, but are deduplicated for
    training. With no training rows, every token is OOV and both scores are 0.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts_df = select_versioned_documents(docs, is_held_out.alias("held_out"))
    ranked_df = _rank_tokens(count_tokens(texts_df.filter(~col("held_out"))))
    vocabulary = _collect_vocabulary(ranked_df, settings)
    encoded_df = _encode_texts(texts_df, ranked_df, vocabulary)
    # Later tasks only use ranks, so avoid sending them the token strings.
    vocabulary = replace(vocabulary, tokens=pa.array([], pa.string()))
    model = _train(
        encoded_df.filter("NOT held_out AND NOT is_repeat"), vocabulary, settings
    )

    score_fn = partial(_score, model, vocabulary)
    schema = "n_tokens long, n_known long, base_score double, score double"
    return with_computed_columns(
        encoded_df, col("ranks"), score_fn, schema, _SCORING_BYTES
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(vocabulary.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` in the ``text`` column, which must not be null."""
    counts_df = texts_df.select("text").mapInArrow(
        _count_batch_tokens, "token string, count long"
    )
    # Tasks already pre-aggregate their counts, so partial aggregation before the shuffle would not help.
    return (
        counts_df.repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _count_batch_tokens(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _COUNTING_BYTES):
        words, counts = count_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch({"token": words, "count": counts})
        yield pa.record_batch({"token": [END_TOKEN], "count": [len(batch)]})


def _rank_tokens(counts_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` column, ordered by descending count and then by token."""
    # Materialize first, because a global sort reads its input twice.
    sorted_df = materialize_and_clean_shuffle(counts_df).orderBy(desc("count"), "token")
    sorted_df = materialize_and_clean_shuffle(
        sorted_df.withColumn("id", monotonically_increasing_id())
    )
    partition_id = shiftright("id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = sizes_to_offsets(
        np.array([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])
    )
    rank = get(lit(offsets.tolist()), partition_id) + col("id") % 2**_ROW_BITS
    return sorted_df.select("token", "count", rank.alias("rank"))


def _collect_vocabulary(
    ranked_df: DataFrame, settings: LanguageModelSettings
) -> _Vocabulary:
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2 n) distinct counts.
    histogram = ranked_df.groupBy("count").agg(count("*").alias("tokens")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    top_tokens = (
        ranked_df.filter(col("rank") < settings.listed_tokens)
        .select("token", "rank")
        .toArrow()
    )
    return _Vocabulary(
        tokens=top_tokens.sort_by("rank")["token"].combine_chunks(),
        counts=np.append(histogram["count"].to_numpy(), 0),
        sizes=np.append(histogram["tokens"].to_numpy(), 1),
    )


def _encode_texts(
    texts_df: DataFrame, ranked_df: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    """Encode each text as token ``ranks``, using a join for tokens not in ``vocabulary.tokens``."""
    encoded_df = texts_df.mapInArrow(
        partial(_encode_batches, vocabulary),
        f"{_ENCODED_SCHEMA}, unlisted array<string>",
    )
    encoded_df = materialize_and_clean_shuffle(
        encoded_df.withColumn("row", monotonically_increasing_id())
    )
    # Pack position and rank into one long, which sorts and shuffles much faster than a struct.
    rank = coalesce("rank", lit(vocabulary.unseen))
    packed_rank = col("place").cast("long") * (vocabulary.unseen + 1) + rank
    unlisted_ranks_df = materialize_and_clean_shuffle(
        encoded_df.select("row", posexplode("unlisted").alias("place", "token"))
        .join(
            ranked_df.filter(col("rank") >= len(vocabulary.tokens)).hint("merge"),
            "token",
            "left",
        )
        .select("row", packed_rank.alias("found"))
        .repartition("row")
        .groupBy("row")
        .agg(sort_array(collect_list("found")).alias("joined"))
    )
    joined_df = encoded_df.drop("unlisted").join(
        unlisted_ranks_df.hint("merge"), "row", "left"
    )
    return materialize_and_clean_shuffle(
        joined_df.mapInArrow(partial(_fill_unlisted_ranks, vocabulary), _ENCODED_SCHEMA)
    )


def _encode_batches(vocabulary: _Vocabulary, batches: Batches) -> Batches:
    """Encode each text as ranks, with the OOV rank as a placeholder for ``unlisted`` tokens."""
    for batch in split_batches(batches, "text", _ENCODING_BYTES):
        vocab_idx, offsets, unlisted = look_up_words(
            pc.ascii_lower(batch["text"]), vocabulary.tokens
        )
        unlisted_idx = np.flatnonzero(vocab_idx < 0)
        ranks = vocab_idx.astype(vocabulary.rank_type)
        ranks[unlisted_idx] = vocabulary.unseen
        dedup_keys = batch["version"].to_numpy() ^ np.asarray(batch["held_out"])
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "version", "held_out")},
                "is_repeat": duplicate_mask(dedup_keys),
                "ranks": to_binary_column(ranks, offsets),
                "unlisted": pa.ListArray.from_arrays(
                    unlisted_idx.searchsorted(offsets).astype(np.int32), unlisted
                ),
            }
        )


def _fill_unlisted_ranks(vocabulary: _Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches(batches, "ranks", _ENCODING_BYTES):
        ranks, offsets = vocabulary.read_ranks(batch["ranks"])
        ranks = ranks.copy()
        packed_ranks = batch["joined"].flatten().to_numpy()
        ranks[ranks == vocabulary.unseen] = packed_ranks % (vocabulary.unseen + 1)
        passthrough = {name: batch[name] for name in _PASSTHROUGH_COLUMNS}
        yield pa.record_batch(
            {**passthrough, "ranks": to_binary_column(ranks, offsets)}
        )


def _init_model(
    vocabulary: _Vocabulary, settings: LanguageModelSettings
) -> LogBilinear:
    """Build an untrained model. The shortlist cutoff never splits tokens with equal counts."""
    counts = vocabulary.counts
    sizes = vocabulary.sizes
    freqs = vocabulary.frequencies
    cutoff = np.count_nonzero(sizes[:-1].cumsum() <= settings.shortlist)
    unit_freqs = np.append(
        freqs[:cutoff].repeat(sizes[:cutoff]), freqs[cutoff:] @ sizes[cutoff:]
    )
    tree = TokenTree(counts[cutoff:] + SMOOTHING, sizes[cutoff:], settings.tree_vectors)
    return LogBilinear.untrained(
        unit_freqs, settings.context, settings.dimensions, settings.seed, tree
    )


def _train(
    encoded_df: DataFrame, vocabulary: _Vocabulary, settings: LanguageModelSettings
) -> LogBilinear:
    model = _init_model(vocabulary, settings)
    n_replicas = max(
        1, math.ceil(vocabulary.total / settings.shard_tokens / settings.averagings)
    )
    shard_id = pmod("version", lit(n_replicas * settings.averagings))
    sharded_df = encoded_df.select("version", "ranks", shard_id.alias("shard"))
    for round_idx in range(settings.averagings):
        round_df = sharded_df.filter(col("shard") % settings.averagings == round_idx)
        # Shards are small but compute-heavy, so Spark must not coalesce them into one task.
        round_df = round_df.withColumn(
            "copy", (col("shard") / settings.averagings).cast("int")
        )
        round_df = round_df.repartitionById(n_replicas, "copy")
        learning_rate = settings.learning_rate / (round_idx + 1)
        model = _train_and_average_shards(
            round_df, model, vocabulary, settings, learning_rate
        )
    return model


def _train_and_average_shards(
    sharded_df: DataFrame,
    model: LogBilinear,
    vocabulary: _Vocabulary,
    settings: LanguageModelSettings,
    learning_rate: float,
) -> LogBilinear:
    """Train one replica per shard and average their parameters, weighted by token count."""
    n_parameters = len(model.parameters)
    chunk_offsets = np.append(
        np.arange(0, n_parameters, _PARAMETERS_PER_CHUNK), n_parameters
    )

    def train_replica(shard: pa.Table) -> pa.Table:
        unique_texts = shard["ranks"].take(
            np.unique(shard["version"].to_numpy(), return_index=True)[1]
        )
        ranks, offsets = vocabulary.read_ranks(unique_texts.combine_chunks())
        rng = np.random.default_rng([settings.seed, shard["shard"][0].as_py()])
        hyperparams = (settings.batch_size, settings.noise_samples, learning_rate)
        replica = model.trained(
            model.contexts(ranks, offsets), ranks, *hyperparams, rng
        )
        values = to_binary_column(replica.parameters, chunk_offsets)
        starts = chunk_offsets[:-1]
        return pa.table(
            {"start": starts, "tokens": [len(ranks)] * len(starts), "values": values}
        )

    def average_chunk(chunk: pa.Table) -> pa.Table:
        values = get_bytes_and_offsets(chunk["values"].combine_chunks())[0].view(
            np.float32
        )
        mean = np.average(values.reshape(len(chunk), -1), 0, chunk["tokens"].to_numpy())
        return pa.table(
            {"start": chunk["start"][:1], "values": [np.float32(mean).tobytes()]}
        )

    averaged_df = materialize_and_clean_shuffle(
        sharded_df.groupBy("copy")
        .applyInArrow(train_replica, "start long, tokens long, values binary")
        .groupBy("start")
        .applyInArrow(average_chunk, "start long, values binary")
    )
    parameters = model.parameters.copy()
    for start, values in averaged_df.collect():
        parameters[start : start + _PARAMETERS_PER_CHUNK] = np.frombuffer(
            values, np.float32
        )
    return replace(model, parameters=parameters)


def _score(
    model: LogBilinear, vocabulary: _Vocabulary, column: pa.Array
) -> dict[str, np.ndarray]:
    ranks, offsets = vocabulary.read_ranks(column)
    log_probs = model.log_probabilities(model.contexts(ranks, offsets), ranks)
    return {
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(ranks != vocabulary.unseen, offsets),
        "base_score": segment_sums(vocabulary.log_frequencies(ranks), offsets),
        "score": segment_sums(log_probs, offsets) / np.log(10),
    }
