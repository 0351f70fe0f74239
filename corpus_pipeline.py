"""Turn raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and writes its result as Parquet, so
losing an executor only recomputes its partitions of one stage. Every stage except the last
preserves its input columns, regardless of their names. Rows with a null or duplicate id are
processed like any other document, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm import (
    exact_dedup,
    language,
    packing,
    queries,
    simhash,
    substring_dedup,
)
from quayline.llm.token_ids import Encoder
from quayline.operators.shaping import project
from quayline.workspace import resolve_output_folder, write_and_reread


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages labelled in ``lang``.

    This removes texts with no letters, including null and empty ones, and texts whose most likely
    language has a probability below 0.5. Documents with a null ``lang`` are also classified.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs), min_score=0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, queries.EXACT_DEDUP_OPTIONS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs, queries.NEAR_DEDUP_OPTIONS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 35 or more words, and drop documents emptied as a result.

    ``n_chars`` is recomputed, and is 0 for null text.
    """
    # The operator only reuses a single shuffle of the texts if all of its input columns are used.
    deduped = substring_dedup.remove_repeats(
        docs.drop("n_chars"), queries.SUBSTRING_DEDUP_OPTIONS
    )
    with_n_chars = deduped.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    )
    return project(with_n_chars, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence segment with its token ids."""
    encoder = Encoder(queries.tokenizer_file(queries.WORD_TOKENIZER), by_word=True)
    return packing.pack_documents(docs, encoder, queries.PACKING_OPTIONS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage writes to a new folder named after it, under ``out_dir`` or the shared default.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_folder = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), f"{output_folder}/{name}")
    return docs
