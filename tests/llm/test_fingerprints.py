"""Test that fingerprint decoding recovers exactly the paragraphs that differ between versions."""

from collections import Counter

import pytest

from quayline.llm.fingerprints import (
    paragraph_digests,
    subtract_fingerprints,
    with_comparisons,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, add_conflicting_columns, make_documents_df
from tests.support import make_df, collect_tuples


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


PAIRS = {
    "equal": (lines(range(9)), lines(range(9))),
    "reordered and respaced": (
        lines(range(9)),
        "\n\n " + lines(reversed(range(9))) + "\r\n",
    ),
    "one edit in a long text": (lines(range(20_000)), lines(range(1, 20_001))),
    "rewritten": (lines(range(900)), lines(range(600, 2_000))),
    "repeats": ("again\n" * 70, "again\n" * 4),
    "emptied": (lines(range(3)), None),
    "blank": (None, " \n"),
}


@pytest.fixture(scope="module")
def compared(spark):
    rows = [(name, *texts) for name, texts in PAIRS.items()]
    versions = make_df(spark, "name string, text string, new string", rows)
    return {row.name: row for row in with_comparisons(versions, ["new"]).collect()}


@pytest.mark.parametrize("name", PAIRS)
def test_diff_matches_paragraph_multiset_difference(compared, name):
    texts = [text or "" for text in PAIRS[name]]
    diff = compared[name].versus_new
    old, new = (
        Counter(filter(None, map(str.strip, text.split("\n")))) for text in texts
    )
    assert (len(diff.removed), len(diff.added)) == (
        (old - new).total(),
        (new - old).total(),
    )
    assert diff.likeness == (
        (old & new).total() / (old | new).total() if old | new else 1.0
    )
    before, after = (
        {f"{digest:016x}" for digest in paragraph_digests(text)} for text in texts
    )
    assert (diff.removed, diff.added) == (
        sorted(before - after),
        sorted(after - before),
    )
    assert (diff.fingerprint == compared[name].fingerprint) == (old == new)


def test_only_large_differences_need_larger_tables(compared):
    small = compared["one edit in a long text"]
    large = compared["rewritten"]
    assert small.versus_new.attempts == 1 and large.versus_new.attempts > 3
    recovered = subtract_fingerprints(small.fingerprint, small.versus_new.fingerprint)
    assert recovered == (
        paragraph_digests("paragraph 0"),
        paragraph_digests("paragraph 20000"),
    )
    assert (
        subtract_fingerprints(large.fingerprint, large.versus_new.fingerprint) is None
    )


def test_handles_edge_cases_and_empty_input(spark):
    documents = add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result_df = with_fingerprint(documents)
    assert result_df.columns == documents.columns and result_df.count() == len(
        EDGE_CASE_ROWS
    )
    fingerprints = dict(collect_tuples(result_df, "text", "fingerprint"))
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n"] == "A" * 512
    )
    assert len(set(fingerprints.values())) == len(fingerprints) - 2
    assert with_fingerprint(make_documents_df(spark, [])).isEmpty()
