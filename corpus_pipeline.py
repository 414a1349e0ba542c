"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the output of the previous stage and the source table directory.
All but the last preserve the schema of ``documents``. Every stage accepts an empty DataFrame,
extra columns, and null or duplicate ids and texts; see each docstring for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from shelfcast.llm.bpe import load_tokenizer, with_token_ids
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.jobs import (
    BPE_FILE,
    SENTENCEPIECE_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from shelfcast.llm.language_id import fit_language_identifier, load_pieces
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.substring_dedup import remove_duplicate_substrings
from shelfcast.llm.tables import materialize_and_clean_shuffle


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the ``lang`` languages with probability above 0.5.

    The language identifier is trained on rows with a ``lang`` label and applied to every row's
    text. Null texts and texts with no letters are dropped; if no row is labeled, all rows are.
    Texts that score no better than chance in every trained language, such as random characters
    and unrelated languages, are also dropped. A closely related language may still be
    misclassified as a trained one.
    """
    pieces = load_pieces(spark, resolve_tokenizer_path(SENTENCEPIECE_FILE))
    return fit_language_identifier(docs, pieces).keep_identified(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group.

    Identical rows count as duplicates, as do all null and empty texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of lines and passages, and drop documents left blank as a result.

    ``n_chars`` is updated to match the new text. Documents with no duplicate content, including
    null and empty ones, are returned unchanged.
    """
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(docs.select("doc_id", "text", metadata))
    is_unchanged = size("removed") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null and empty texts produce no tokens."""
    encoded_df = with_token_ids(
        docs, load_tokenizer(spark, resolve_tokenizer_path(BPE_FILE))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
