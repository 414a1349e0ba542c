"""Jobs that run the corpus operators on a folder of Parquet tables with default settings.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``) and, for the jobs that need them,
``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). Tokenizer files are read from ``tokenizer_dir``, which defaults to
the local folder set in the ``TOKENIZER_DIR`` environment variable.

Some jobs hold out a fixed fold of the documents from training, so their output can be used to
evaluate performance on unseen text. Documents with a null id are never held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, length, lit, sha2

from shelfcast.llm.bpe import load_tokenizer, with_round_trip
from shelfcast.llm.decontamination import with_contamination
from shelfcast.llm.html_extraction import with_main_text
from shelfcast.llm.language_id import fit_language_identifier, load_pieces
from shelfcast.llm.lm_scoring import score_with_language_model
from shelfcast.llm.near_dedup import cluster_near_duplicates
from shelfcast.llm.quality_classifier import fit_embedding_classifier
from shelfcast.llm.quality_rules import fit_quality_rules
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from shelfcast.llm.tables import id_fold
from shelfcast.llm.toxicity import fit_toxicity_chain

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3
# Assumes that keeping a toxic document costs three times as much as dropping a harmless one.
MAX_HARMLESS_SCORE = 0.25


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir``, defaulting to the local ``TOKENIZER_DIR`` folder."""
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder}/{filename}"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, training on labels from 4 of 5 folds."""
    docs = _read_documents(spark, folder)
    is_held_out = _is_held_out(folds=5, fold=0)
    train_labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    scored_docs = fit_embedding_classifier(docs, train_labels).transform(docs)
    predicted_label = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted_label
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article as plain text, along with its length in code points."""
    pages = with_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's token count and SHA-256 digests of its token ids and decoded text.

    The digests allow auditing a tokenized corpus without storing it twice. Token ids are hashed as
    little-endian unsigned 32-bit integers.
    """
    tokenizer = load_tokenizer(spark, resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    return with_round_trip(_read_documents(spark, folder), tokenizer).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging all but each cluster's representative."""
    return cluster_near_duplicates(_read_documents(spark, folder)).drop("version")


def document_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels from 3 of 4 folds."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = _is_held_out(folds=4, fold=2)
    pieces = load_pieces(
        spark, resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    predictions = fit_language_identifier(docs.filter(~is_held_out), pieces).transform(
        docs
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and longest overlap in words."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return with_contamination(_read_documents(spark, folder), benchmark).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, calibrated quality probability and filter decision."""
    docs = _read_documents(spark, folder)
    scored_docs = fit_quality_rules(
        docs, read_corpus_table(spark, folder, "labels")
    ).transform(docs)
    return scored_docs.select(
        *scored_docs.drop("text", "quality_probability").columns, "quality_probability"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag and per-category scores."""
    docs = _read_documents(spark, folder)
    chain = fit_toxicity_chain(docs, read_corpus_table(spark, folder, "labels"))
    is_toxic = (col("toxic_score") > MAX_HARMLESS_SCORE).alias("is_toxic")
    score_cols = (f"{category}_score" for category in reversed(chain.links))
    return chain.transform(docs).select("doc_id", is_toxic, *score_cols)


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under language models trained on 4 of 5 folds."""
    return score_with_language_model(
        _read_documents(spark, folder), _is_held_out(folds=5, fold=1)
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(_read_documents(spark, folder)).withColumn(
        "n_removed_chars", n_removed
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out(folds: int, fold: int) -> Column:
    return id_fold(folds).eqNullSafe(fold)
