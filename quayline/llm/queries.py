"""Run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.frames import frame_from_records
from quayline.llm import (
    exact_dedup,
    language,
    packing,
    segmentation,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from quayline.llm.piece_vocabulary import PieceVocabulary
from quayline.llm.token_ids import Encoder

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
EXACT_DEDUP_OPTIONS = exact_dedup.MergeOptions(keep="largest")
NEAR_DEDUP_OPTIONS = simhash.SimHashOptions(shingle_words=3, max_distance=3)
SUBSTRING_DEDUP_OPTIONS = substring_dedup.RepeatOptions(min_words=35)
PACKING_OPTIONS = packing.PackingOptions(end_id=2, tiers=(256, 1024, 4096))
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
N_BEST = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _in_fold(fold: int, fold_count: int) -> Column:
    """Check whether ``doc_id``, cast to string, hashes to ``fold`` by CRC-32; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % fold_count == fold


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule; unmatched pages are allowed."""
    rules = frame_from_records(
        spark, URL_RULES, {"verdict": "string", "host": "string", "path": "string"}
    )
    verdicts = url_filter.with_verdict(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), EXACT_DEDUP_OPTIONS
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near-duplicates."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DEDUP_OPTIONS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's duplicate spans of 35+ words, with a digest of the remaining words."""
    repeats = substring_dedup.find_repeats(
        read_table(spark, data_dir, "documents"), SUBSTRING_DEDUP_OPTIONS
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return repeats.select("doc_id", "n_words", "n_removed", digest, "repeats")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the ids from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(documents.filter(~held_out))
    return language.with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the ids from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(documents, labels)
    return toxicity.with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as its four best segmentations and decode the best back to text."""
    vocabulary = PieceVocabulary.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return segmentation.with_segmentations(documents, vocabulary, N_BEST).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and return each piece with a checksum."""
    encoder = Encoder(tokenizer_file(WORD_TOKENIZER, tokenizer_dir), by_word=True)
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), encoder, PACKING_OPTIONS
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
