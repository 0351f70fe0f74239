"""Test exact deduplication against a dict-based reference for several merge tree shapes."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayline.llm import queries, queries_sql
from quayline.llm.exact_dedup import (
    MergeOptions,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LOWER_ASCII,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    add_conflicting_columns,
    make_documents_df,
)
from tests.support import assert_rows

ROWS = [
    *(
        (doc_id, "Hot" if doc_id % 3 else f"text {doc_id % 40}")
        for doc_id in range(300)
    ),
    (300, "hOT"),
    (None, "hot"),
    (301, "Éa"),
    (302, "ÉA"),
    (303, "éa"),
    (304, "hot "),
    *EDGE_CASE_ROWS,
]


def expected_duplicate_groups(choose):
    """Yield each normalized text with its rows and the canonical row to retain."""
    rows_by_text = defaultdict(list)
    for row in ROWS:
        rows_by_text[(row[1] or "").translate(LOWER_ASCII)].append(row)
    for text, rows in rows_by_text.items():
        rows_with_id = [row for row in rows if row[0] is not None]
        yield text, rows, (
            choose(rows_with_id, key=lambda row: row[0]) if rows_with_id else rows[0]
        )


@pytest.mark.parametrize(
    "options, choose",
    [
        (MergeOptions(), min),
        (MergeOptions(keep="largest", fan_in=2, run_length=5), max),
        (MergeOptions(digest=lambda text: F.length(text) % 2, fan_in=3), min),
    ],
    ids=["one round", "four rounds", "colliding digests"],
)
def test_duplicate_groups_match_reference(spark, options, choose):
    expected = [
        (row[0], canonical[0], len(rows), i == rows.index(canonical), digest)
        for text, rows, canonical in expected_duplicate_groups(choose)
        for digest in [hashlib.sha256(text.encode()).hexdigest()]
        for i, row in enumerate(rows)
    ]
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, ROWS).repartition(11), options),
        expected,
    )


def test_dedup_keeps_one_full_row_per_group(spark):
    documents = add_conflicting_columns(make_documents_df(spark, ROWS))
    deduped_df = drop_exact_duplicates(documents, MergeOptions(keep="largest"))
    assert deduped_df.columns == documents.columns
    assert_rows(
        deduped_df,
        [
            (*canonical, *CONFLICTING_COLUMN_NAMES)
            for _, _, canonical in expected_duplicate_groups(max)
        ],
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_dirs):
    result_df = queries.exact_copies(spark, data_dirs["medium"])
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result_df, data_dirs["medium"], queries_sql.EXACT_COPIES)
