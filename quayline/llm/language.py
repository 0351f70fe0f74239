"""Identify languages by logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayline.concurrency import run_concurrently
from quayline.frames import frame_from_records
from quayline.llm.documents import with_row_key, restore_columns, sanitize_text
from quayline.llm.ftrl import Ftrl, SparseWeights, fit_temperature, softmax
from quayline.llm.ngrams import SparseRows, count_ngrams, tf_idf
from quayline.llm.tasks import Columns, annotate, iter_chunks, map_batches

UNDETERMINED = "und"

# More distinct labels than there are written languages means the column holds something else.
MAX_LANGUAGES = 5_000

_LETTER = r"\p{L}"
_HASH_RANGE = 2**53


@dataclass(frozen=True)
class LanguageOptions:
    """Options for feature extraction and for sampling the labelled training data.

    The sample holds at most ``sample_rows`` distinct, untruncated texts and about ``sample_bytes``
    bytes. Each language gets an equal share of both budgets, and at least one text. Only n-gram
    counts are collected, so a text's size in bytes is capped at the number of hash slots. Every
    ``calibration_period``-th text of a language is held out from training to fit the temperature.
    """

    longest_ngram: int = 3
    slot_bits: int = 18
    sample_rows: int = 4_000
    sample_bytes: int = 16 << 20
    calibration_period: int = 5
    optimizer: Ftrl = Ftrl()

    def __post_init__(self) -> None:
        if min(self.sample_rows, self.sample_bytes) < 1:
            raise ValueError("The sample must have room for a text")


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by ``fit_language_model``. ``weights`` is None if ``languages`` is empty."""

    options: LanguageOptions
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseWeights | None = None
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its calibrated probability."""
        if self.weights is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        counts = count_ngrams(texts, self.options.longest_ngram, self.options.slot_bits)
        probabilities = softmax(
            self.weights.logits(tf_idf(counts, self.idf)) / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
        )


def fit_language_model(
    labelled: DataFrame, options: LanguageOptions = LanguageOptions()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Document frequencies are computed over all remaining rows; only the weights use a sample.
    Texts are sampled and ordered by hash, so the model does not depend on the partitioning.
    """
    rows = labelled.select(sanitize_text().alias("text"), F.col("lang").cast("string"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    stats, frequencies = run_concurrently(
        rows.sparkSession,
        lambda: _language_stats(rows, options),
        lambda: _document_frequencies(rows, options),
    )
    row_count = sum(language.rows for language in stats)
    idf = (np.log((1 + row_count) / (1 + frequencies)) + 1).astype(np.float32)
    if not stats:
        return LanguageModel(options, (), idf)

    sample = list(_sample_training_rows(rows, stats, options))
    languages = tuple(sorted({language for language, _ in sample}))
    seen, training, calibration = Counter(), [], []
    for language, counts in sample:
        seen[language] += 1
        split = training if seen[language] % options.calibration_period else calibration
        split.append((tf_idf(counts, idf), languages.index(language)))
    weights = options.optimizer.fit(training, len(idf), len(languages))
    logits = np.reshape(
        [weights.logits(row) for row, _ in calibration], (-1, len(languages))
    )
    temperature = fit_temperature(logits, np.array([label for _, label in calibration]))
    return LanguageModel(options, languages, idf, weights, temperature)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability as ``score``, both computed from the text alone.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the language that sorts first. Every row, including duplicates, is
    scored on its full text, and empty input gives empty output. Other columns are preserved unless
    they share a name with an output column.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = {"lang_pred": "string", "score": "double"}
    return annotate(
        documents,
        [sanitize_text()],
        lambda texts: model_bc.value.predict(texts),
        schema,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted as one of ``languages`` (default: any) with at least ``min_score``.

    A model with no languages cannot classify, so it only drops texts without letters.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(_LETTER))
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    scored = with_language(with_row_key(documents), model)
    is_accepted = F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    return restore_columns(scored.filter(is_accepted), documents)


def _sampling_hash() -> Column:
    """Hash ``text`` and ``lang`` to [0, 1), so that duplicates get the same value."""
    return F.pmod(F.xxhash64("text", "lang"), F.lit(_HASH_RANGE)) / _HASH_RANGE


def _language_stats(rows: DataFrame, options: LanguageOptions) -> list[Row]:
    """Collect row count, approximate distinct texts, mean size and minimum hash per language."""
    size = F.least(F.octet_length("text"), F.lit(2**options.slot_bits))
    by_language = rows.withColumn("lot", _sampling_hash()).groupBy("lang")
    stats = by_language.agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("lot").alias("texts"),
        F.avg(size).alias("size"),
        F.min("lot").alias("lowest"),
    )
    collected = stats.take(MAX_LANGUAGES + 1)
    if len(collected) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    return collected


def _document_frequencies(rows: DataFrame, options: LanguageOptions) -> np.ndarray:
    """Count the texts in which each hash slot occurs."""
    count_fn = partial(_count_slots, options=options)
    partial_counts = map_batches(
        rows.select("text"), count_fn, {"slot": "int", "texts": "bigint"}
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(2**options.slot_bits)
    frequencies[totals["slot"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def _count_slots(
    batches: Iterator[pa.RecordBatch], options: LanguageOptions
) -> Iterator[Columns]:
    totals = np.zeros(2**options.slot_bits, np.int64)
    for chunk in iter_chunks(batches):
        counts = count_ngrams(chunk["text"], options.longest_ngram, options.slot_bits)
        totals += np.bincount(counts.slots, minlength=len(totals))
    slots = np.flatnonzero(totals)
    yield slots, totals[slots]


def _sample_training_rows(
    rows: DataFrame, stats: list[Row], options: LanguageOptions
) -> Iterator[tuple[str, SparseRows]]:
    """Yield the language and n-gram counts of each sampled text, shuffled across languages."""
    rates = [
        (
            lang,
            min_hash,
            min(options.sample_rows, options.sample_bytes / size) / len(stats) / texts,
        )
        for lang, _, texts, size, min_hash in stats
    ]
    rate_schema = {"lang": "string", "lowest": "double", "rate": "double"}
    rates = frame_from_records(rows.sparkSession, rates, rate_schema)
    sample_key = (_sampling_hash() - F.col("lowest")) / F.least("rate", F.lit(1.0))
    sampled = (
        rows.join(F.broadcast(rates), "lang")
        .withColumn("draw", sample_key)
        .filter("draw < 1")
    )
    schema = {"slots": "array<int>", "counts": "array<int>"}
    counted = annotate(
        sampled, [F.col("text")], partial(_counts_as_lists, options=options), schema
    )
    distinct = counted.select("draw", "lang", "slots", "counts").dropDuplicates(
        ["draw", "lang"]
    )
    sample = distinct.orderBy("draw", "lang").limit(options.sample_rows).toArrow()
    for language, slots, counts in zip(
        sample["lang"], sample["slots"], sample["counts"]
    ):
        views = slots.values.to_numpy(), counts.values.to_numpy()
        yield language.as_py(), SparseRows(np.array([0, len(slots)]), *views)


def _counts_as_lists(texts: pa.Array, options: LanguageOptions) -> Columns:
    offsets, *arrays = count_ngrams(texts, options.longest_ngram, options.slot_bits)
    return [pa.ListArray.from_arrays(offsets, array) for array in arrays]
