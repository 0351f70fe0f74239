"""Test that N-best segmentations match an exhaustive search and decode to the original text."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayline.llm import queries
from quayline.llm.piece_vocabulary import PieceVocabulary
from quayline.llm.segmentation import (
    all_segmentations,
    with_decoded,
    with_segmentations,
)
from tests.llm.corpus import EDGE_CASE_ROWS, add_conflicting_columns, make_documents_df
from tests.support import collect_tuples

TOY_SCORES = {
    "?": 0,
    "▁": -3,
    "a": -2,
    "b": -2,
    "é": -5,
    "ab": -4,
    "▁a": -2,
    "bab": -3,
    "aé": -1,
}


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return PieceVocabulary.load(model_file)


def best_scores(text, scores, n_best):
    """Return the top ``n_best`` scores over all segmentations of ``text``."""

    @cache
    def score_suffix(suffix):
        prefixes = (
            suffix[:length]
            for length in range(1, len(suffix) + 1)
            if suffix[:length] in scores
        )
        totals = [
            scores[prefix] + score
            for prefix in prefixes
            for score in score_suffix(suffix[len(prefix) :])
        ]
        return sorted(totals, reverse=True)[:n_best] if suffix else [0]

    return score_suffix(f" {text}".replace(" ", "▁") if text else "")


def assert_best_segmentations(spark, texts, vocabulary, pieces, n_best):
    scores = dict(zip(pieces, vocabulary.scores))
    encoded_df = with_segmentations(
        make_documents_df(spark, enumerate(texts)), vocabulary, n_best
    )
    for text, paths in collect_tuples(encoded_df.select("text", all_segmentations())):
        assert [path.score for path in paths] == best_scores(text, scores, n_best)
        assert len({tuple(path.ids) for path in paths}) == len(paths)
        for score, ids in paths:
            assert (
                "".join(pieces[piece_id] for piece_id in ids).replace("▁", " ")[1:]
                == text
            )
            assert score == sum(vocabulary.scores[ids])


@pytest.mark.parametrize("wanted", [1, 3, 40])
def test_n_best_matches_reference_with_tied_scores(spark, wanted):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aabbé ?", k=rng.randrange(25))) for _ in range(300)]
    piece_types = ["unknown"] + ["text"] * (len(TOY_SCORES) - 1)
    toy_vocabulary = PieceVocabulary(
        list(TOY_SCORES), list(TOY_SCORES.values()), piece_types
    )
    assert_best_segmentations(spark, texts, toy_vocabulary, list(TOY_SCORES), wanted)


def test_n_best_matches_reference_with_real_vocabulary(spark, vocabulary, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    texts = [
        "the theory of the   thing, the end.",
        "Überraschung: неожиданность",
        "a" * 60,
    ]
    assert_best_segmentations(
        spark, texts, vocabulary, model.id_to_piece(list(range(len(model)))), 12
    )


def test_all_segmentations_of_edge_cases_round_trip(spark, vocabulary, model_file):
    rows = [*EDGE_CASE_ROWS, (1, "  </s> <0x41> \U000e0041 ")]
    encoded_df = with_segmentations(
        add_conflicting_columns(make_documents_df(spark, rows)), vocabulary, 3
    )
    assert collect_tuples(encoded_df, "round_trip") == [(True,)] * len(rows)
    paths = encoded_df.select("text", F.inline(all_segmentations()))
    model = SentencePieceProcessor(model_file=model_file)
    for text, ids, decoded in collect_tuples(
        with_decoded(paths, vocabulary), "text", "ids", "decoded"
    ):
        assert decoded == (text or "") == model.decode(ids)


def test_handles_null_text_and_empty_input(spark, vocabulary):
    encoded_df = with_segmentations(
        make_documents_df(spark, [(1, None)]), vocabulary, 3
    )
    assert collect_tuples(encoded_df, "ids", "score", "alternatives") == [([], 0, [])]
    assert with_segmentations(make_documents_df(spark, []), vocabulary, 3).isEmpty()


def test_decodes_null_control_and_invalid_ids(spark, vocabulary):
    ids_df = spark.sql(
        "VALUES (NULL), (array(1, 2)), (array(-4, NULL, 99999, 258))"
    ).toDF("ids")
    assert collect_tuples(with_decoded(ids_df, vocabulary), "decoded") == [
        ("",),
        ("",),
        ("�" * 4,),
    ]


def test_query_round_trips_every_document(spark, data_dirs):
    encoded_df = queries.piece_segmentations(spark, data_dirs["small"])
    assert collect_tuples(
        encoded_df.agg(F.bool_and("round_trip"), F.max(F.size("alternatives")))
    ) == [(1, 3)]
