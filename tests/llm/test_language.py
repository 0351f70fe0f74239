"""Test the language classifier's held-out accuracy, sparsity and calibration."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayline.llm import queries
from quayline.llm.ftrl import Ftrl, fit_temperature, softmax
from quayline.llm.language import (
    LanguageOptions,
    fit_language_model,
    filter_by_language,
    with_language,
)
from quayline.llm.ngrams import SparseRows, count_ngrams, tf_idf
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_rows, make_df, collect_tuples

SMALL_SAMPLE = LanguageOptions(sample_rows=200)


@pytest.fixture(scope="module")
def labelled(spark, data_dirs):
    return queries.read_table(spark, data_dirs["medium"], "documents")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, SMALL_SAMPLE)


@pytest.mark.parametrize("slot_bits", [24, 31])
def test_ngram_counts_match_reference(slot_bits):
    texts = ["Abab abÄ", "", "\U0001f600" * 5, "b"]
    counts = count_ngrams(pa.array(texts), 3, slot_bits)
    for text, row_counts in zip(
        texts, np.split(counts.values, counts.offsets[1:-1]), strict=True
    ):
        padded = f" {text.lower()} "
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(row_counts) == sorted(Counter(ngrams).values())


def test_tf_idf_matches_hand_computed_example():
    row = SparseRows(np.array([0, 2]), np.array([0, 1]), np.array([1.0, np.e]))
    assert tf_idf(row, np.array([3.0, 2.0])).values == pytest.approx([0.6, 0.8])


def test_ftrl_step_zeroes_weights_below_l1_threshold():
    row = SparseRows(np.array([0, 2]), np.array([0, 2]), np.array([1.0, 0.1]))
    optimizer = Ftrl(rate=2.0, smoothing=1.5, l1=0.1, l2=1.0, epochs=1)
    weights = optimizer.fit([(row, 1)], slot_count=3, class_count=2)
    assert weights.places.tolist() == [1, 0, 0]
    assert weights.by_class[:, 1] == pytest.approx([-0.2, 0.2])


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 6, (20_000, 3))
    labels = (softmax(logits / 3).cumsum(axis=1) > rng.random((20_000, 1))).argmax(
        axis=1
    )
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.05)


def test_held_out_accuracy(spark, data_dirs, labelled):
    predictions = queries.document_languages(spark, data_dirs["medium"]).join(
        labelled, "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, confidence = (
        predictions.filter("held_out").agg(F.avg(is_correct), F.avg("score")).first()
    )
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.04)


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(labelled.repartition(5), SMALL_SAMPLE)
    assert np.array_equal(refitted_model.weights.by_class, model.weights.by_class)


def test_learns_language_when_every_text_exceeds_sample_bytes(spark):
    # Synthetic languages.
    rows = [
        (f"{word} " * 20_000 + str(i), word)
        for word in ("ab", "cd", "ef")
        for i in range(3)
    ]
    labelled = make_df(spark, "text string, lang string", rows)
    model = fit_language_model(labelled, LanguageOptions(sample_bytes=100))
    assert with_language(labelled, model).filter("lang_pred = lang").count() == len(
        rows
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    documents = add_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 \U0001f600")])
    )
    predictions = collect_tuples(
        with_language(documents, model), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0.25 <= score <= 1
        else:
            assert (language, score) == ("und", 0)
    assert with_language(make_documents_df(spark, []), model).isEmpty()


def test_filter_by_language_keeps_full_rows(labelled, model):
    documents = add_conflicting_columns(labelled.filter("n_chars > 3000"))
    filtered_df = filter_by_language(documents, model, 0.3, ["de"])
    assert_rows(filtered_df, collect_tuples(documents.filter("lang = 'de'")))


@pytest.mark.parametrize("label", [None, "xx"])
def test_single_class_model_drops_only_texts_without_letters(spark, label):
    documents = make_documents_df(spark, [(1, "words"), (2, "123"), (3, None)])
    single_class_model = fit_language_model(documents.withColumn("lang", F.lit(label)))
    assert_rows(
        filter_by_language(add_conflicting_columns(documents), single_class_model),
        [(1, "words", *CONFLICTING_COLUMN_NAMES)],
    )
