"""Test SimHash fingerprints and connected components against a brute-force all-pairs reference."""

import random

import pytest
from xxhash import xxh64_intdigest

from quayline.llm import queries
from quayline.llm.simhash import (
    SimHashOptions,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LOWER_ASCII,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows, make_df, collect_tuples

ROWS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id % 4, 400)} {generate_text(doc_id, doc_id % 9)}",
        )
        for doc_id in range(80)
    ),
    (80, generate_text(0, 400).upper().replace(" ", "\n\t")),
    (81, "One"),
    (82, "a b c d"),
    *EDGE_CASE_ROWS,
]


def simhash(text):
    words = split_words((text or "").translate(LOWER_ASCII))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(values, max_distance=3):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_rows(rows):
    doc_hashes = [(doc_id, simhash(text)) for doc_id, text in rows]
    distinct_hashes = {doc_hash for _, doc_hash in doc_hashes}
    components = find_connected_components(
        distinct_hashes, find_pairs_within_distance(distinct_hashes)
    )
    for doc_id, doc_hash in doc_hashes:
        member_ids = (
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in components[doc_hash] and other_id is not None
        )
        yield doc_id, f"{doc_hash:016x}", min(member_ids, default=None)


def test_components_match_brute_force(spark):
    expected = list(expected_rows(ROWS))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    assert_rows(find_near_duplicates(make_documents_df(spark, ROWS)), expected)


@pytest.mark.parametrize("distance, bucket_size", [(3, 2048), (3, 24), (1, 4), (0, 1)])
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(5)
    base_hashes = [rng.getrandbits(64) for _ in range(3)]
    bits = [1 << bit for bit in range(44, 64)]
    flip_masks = (sum(rng.sample(bits, rng.randrange(9))) for _ in range(700))
    hashes = {(rng.choice(base_hashes) ^ mask) - 2**63 for mask in flip_masks}
    options = SimHashOptions(max_distance=distance, bucket_size=bucket_size)
    edges = link_fingerprints(make_df(spark, "simhash bigint", zip(hashes)), options)
    assert find_connected_components(
        hashes, collect_tuples(edges)
    ) == find_connected_components(hashes, find_pairs_within_distance(hashes, distance))


def test_dedup_keeps_one_full_row_per_component(spark):
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, ROWS))
    )
    canonical_rows = {
        row
        for row, expected in zip(ROWS, expected_rows(ROWS))
        if expected[0] == expected[2]
    }
    assert_rows(
        deduped_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in canonical_rows]
    )


def test_handles_empty_input_and_single_document(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, [(1, "alone")])), [(1, "alone")]
    )


def test_query_matches_brute_force(spark, data_dirs):
    rows = collect_tuples(
        queries.read_table(spark, data_dirs["small"], "documents"), "doc_id", "text"
    )
    assert_rows(queries.near_copies(spark, data_dirs["small"]), expected_rows(rows))
