"""Seed-and-extend deduplication removes the same words as a brute-force n-gram count."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from quayline.llm import queries, queries_sql
from quayline.llm.substring_dedup import (
    RepeatOptions,
    _limit_two_per_key,
    find_repeats,
    remove_repeats,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def expected_rows(rows, ngram_size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = (
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        )
        removed = {pos for start in starts for pos in range(start, start + ngram_size)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), remaining_words


def assert_matches_reference(spark, rows, options):
    result_rows = find_repeats(
        make_documents_df(spark, rows).repartition(3), options
    ).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row[3])), tuple(split_words(row[4])))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(expected_rows(rows, options.min_words))


@pytest.mark.parametrize("crowd", [1000, 2])
def test_matches_reference_around_min_words_threshold(spark, crowd):
    rows = [
        (
            i,
            f"{generate_text(i, i % 7)} {generate_text(1000 + size, size)}\n{generate_text(2000 + i, i % 3)}",
        )
        for i, size in enumerate([34, 35, 36, 90] * 8, start=100)
    ]
    rows += [
        (1, f"{generate_text(1, 40)} between {generate_text(1, 40)}"),
        (2, "echo " * 35),
        (3, "again " * 36),
        (4, generate_text(4, 50).upper()),
        (5, generate_text(4, 50)),
        (6, generate_text(6, 50).replace(" ", " \r\n")),
        (7, generate_text(6, 50)),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_reference(spark, rows, RepeatOptions(crowd=crowd))


@pytest.mark.parametrize(
    "options",
    [
        RepeatOptions(12, 4),
        RepeatOptions(12, 5, 60),
        RepeatOptions(9, 9),
        RepeatOptions(13, 1, 5),
    ],
    ids=str,
)
def test_matches_reference_on_random_text_with_two_word_vocabulary(tuned, options):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(50))))
        for doc_id in range(60)
    ]
    assert_matches_reference(
        tuned({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}), rows, options
    )


@pytest.mark.parametrize("crowd", [1000, 5])
def test_handles_duplicate_rows_with_same_doc_id(tuned, crowd):
    rows = (
        [(None, generate_text(1, 60))] * 50
        + [(2, generate_text(2, 40))] * 3
        + [(2, generate_text(3, 40))]
    )
    rows.append((4, f"{generate_text(4, 20)} {generate_text(1, 36)}"))
    spark = tuned({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert_matches_reference(spark, rows, RepeatOptions(crowd=crowd))


def test_limits_rows_to_two_per_key_across_batches():
    batches = [
        pa.record_batch({"doc_id": ids, "text_hash": [0] * len(ids)})
        for ids in ([1], [1, 1], [1, 1], [1, 2, None, None, None])
    ]
    retained_ids = [
        batch["doc_id"].to_pylist() for batch in _limit_two_per_key(iter(batches))
    ]
    assert retained_ids == [[1], [1], [], [2, None, None]]


def test_remove_repeats_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " keep\tthis\na b  c\nand this\n"),
        (2, "a b c"),
        (3, "a b\n"),
        (4, None),
    ]
    deduplicated_df = remove_repeats(
        add_conflicting_columns(make_documents_df(spark, rows)), RepeatOptions(3, 2)
    )
    expected = [(1, " keep\tthis\nand this\n"), (3, "a b\n"), (4, None)]
    assert_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_and_reuses_text_shuffle(tuned, data_dirs):
    spark = tuned({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = queries.repeated_passages(spark, data_dirs["medium"])
    assert_matches_sql(result_df, data_dirs["medium"], queries_sql.REPEATED_PASSAGES)
    assert (
        "ReusedExchange [doc_id"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
