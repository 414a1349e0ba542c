"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from shelfcast.llm.texts import MEGABYTE, text_or_empty
from shelfcast.session import materialize

_SAMPLE_HASH_RANGE = 2**62


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and total bytes of text in a training sample."""

    rows: int = 6_000
    text_bytes: int = 24 * MEGABYTE


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limits: SampleLimits
) -> DataFrame:
    """Return ``draw``, the full ``text`` and ``label_cols`` for a random sample within ``limits``.

    Documents are sampled by ``draw``, a hash of ``doc_id``, so the result is independent of
    partitioning. Labels with a null id, a null value or no matching document are dropped. Duplicate
    ids resolve to the maximum label and the last text in sort order. Only sampled texts are shuffled.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    valid_labels = materialize(
        labels.select(doc_id, *label_cols)
        .dropna()
        .groupBy("doc_id")
        .agg(*(F.max(col(name).cast("int")).alias(name) for name in label_cols))
        .join(docs.select(doc_id).distinct(), "doc_id")
        .withColumn("draw", pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE)))
    )
    # Pre-filter with a safety margin to avoid every task sending a full top-N to the final sort.
    fraction = min(1.0, (2 * limits.rows + 100) / max(valid_labels.count(), 1))
    sampled_labels = (
        valid_labels.filter(col("draw") <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy("draw")
        .limit(limits.rows)
    )
    sample = materialize(
        docs.select(doc_id, text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", *label_cols)
        .agg(F.max("text").alias("text"))
        .filter(octet_length("text") <= limits.text_bytes)
    )
    sizes = (
        sample.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    keys_within_limit = sizes["draw"].to_numpy()[
        sizes["size"].to_numpy().cumsum() <= limits.text_bytes
    ]
    return sample.filter(col("draw") <= int(keys_within_limit.max(initial=-1)))


def collect_sample(
    sample: DataFrame, label_cols: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Collect the texts and a matrix with one column per label to the driver, sorted by ``draw``."""
    table = sample.select("draw", "text", *label_cols).toArrow().sort_by("draw")
    labels = np.column_stack(
        [table[name].to_numpy().astype(np.int64) for name in label_cols]
    )
    return table["text"].combine_chunks(), labels
