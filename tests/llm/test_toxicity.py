"""The toxicity grammar scores clauses rather than words. All insults and threats are synthetic."""

import pytest
from pyspark.sql import functions as F

from quayline.llm import queries
from quayline.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


@pytest.mark.parametrize(
    "text, weights",
    [
        ("What a lovely day", []),
        ("What an idiot", [1.0]),
        ("Such IDIOTS", [1.0]),
        ("You’re an idiot", [2.0]),
        ("You stupid idiot", [2.5]),
        ("You are not an idiot", [0.2]),
        ("Do not go. You are an idiot", [2.0]),
        ("Someone said that you are an idiot", [0.4]),
        ("Someone said you are not an idiot", [0.04]),
        ('The word "idiot" is rude', [0.2]),
        ('The word "fine" suits an idiot', [1.0]),
        ("I will kill you", [2.0]),
        ("I will never hurt you", [0.2]),
        ("I will kill the process", [0.1]),
        ("Weeds kill crops; du Trottel", [0.04, 2.0]),
    ],
)
def test_clause_weights_match_hand_computed_values(text, weights):
    clauses, _ = ToxicityModel().match(text)
    assert [weight for _, _, weight in clauses] == pytest.approx(weights)


def test_edge_cases_get_baseline_score_and_trailing_clause_is_scored(spark):
    long_text = generate_text(1, 30_000) + ". You idiot"
    scored_df = with_toxicity(
        add_conflicting_columns(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (1, long_text)])
        )
    )
    *clean_rows, toxic_row = collect_tuples(
        scored_df.orderBy("score"), "score", "clauses"
    )
    assert clean_rows == [(pytest.approx(0.018, abs=0.001), [])] * len(EDGE_CASE_ROWS)
    assert toxic_row[0] > 0.5 and toxic_row[1] == [(len(long_text) - 10, 10, 2.0)]
    assert with_toxicity(make_documents_df(spark, [])).isEmpty()


def test_fit_learns_new_insults_without_overfitting_to_duplicates(spark):
    def generate_filler(seed):
        return generate_text(seed, 9).translate(
            str.maketrans("0123456789", "bcdfgjklmp")
        )

    rows = [
        (i, f"{generate_filler(i)} {'zorg' * (i < 30)} {generate_filler(i + 500)}")
        for i in range(300)
    ]
    rows += [(i, "a rare topic for a zorg") for i in range(300, 340)]
    labels = [(doc_id, int("zorg" in text)) for doc_id, text in rows] + [
        (None, 1),
        (40, None),
        (3, 0),
    ]
    model = fit_toxicity_model(
        add_conflicting_columns(make_documents_df(spark, rows)),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert list(model.insults) == ["zorg"]
    texts = ["you zorg", "a zorg", "not a zorg", "a rare topic"]
    scored_df = with_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    targeted_score, untargeted_score, negated_score, clean_score = (
        row.score for row in scored_df.collect()
    )
    assert targeted_score > untargeted_score > 0.5 > negated_score > clean_score


@pytest.mark.parametrize("labels", [[], [(901, 1)], [(901, 1), (902, 0)]])
def test_fit_learns_no_insults_from_uninformative_labels(spark, labels):
    model = fit_toxicity_model(
        make_documents_df(spark, EDGE_CASE_ROWS), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert not model.insults


def test_held_out_precision_and_recall(spark, data_dirs):
    data_dir = data_dirs["medium"].with_name("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    scored_df = scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    sum_exprs = map(F.sum, (F.col("toxic") * F.col("predicted"), "predicted", "toxic"))
    true_positives, predicted_positives, actual_positives = scored_df.agg(
        *sum_exprs
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )
