"""Test that packing preserves all token IDs, fills sequences and balances training steps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayline.llm import queries
from quayline.llm.packing import (
    PackingOptions,
    Piece,
    assemble_sequences,
    balance_steps,
    fill_tiers,
    pack_documents,
)
from quayline.llm.token_ids import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, collect_tuples

SMALL_POOLS = PackingOptions(end_id=2, tiers=(16, 64, 256), ranks=2, pool_bytes=20_000)
ROWS = [
    *((doc_id, generate_text(doc_id, doc_id**2 % 130)) for doc_id in range(200)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(queries.tokenizer_file(queries.WORD_TOKENIZER), by_word=True)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.lists(st.text(" \t\n\x0b\x1c\x85 ́'sΣİé1.<|>~") | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    texts = [*texts, "a<|endoftext|>b it's"]
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = queries.tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        Encoder(path, by_word=True)
    ids, _ = Encoder(path).encode(pa.array(["a  b\n"]))
    assert ids.tolist() == encode_token_ids(Tokenizer.from_file(path), "a  b\n")


def test_fill_tiers_matches_hand_computed_example():
    assert fill_tiers([13, 2, 2, 4], (4, 8)) == {
        8: [[Piece(8, 0, 0)], [Piece(5, 0, 8), Piece(2, 2, 0), Piece(1, 1, 0)]],
        4: [[Piece(4, 3, 0)], [Piece(1, 1, 1)]],
    }


def test_step_cost_is_balanced_across_ranks():
    rng = random.Random(4)
    sequences = fill_tiers([rng.randint(1, 256) for _ in range(6_000)], (256,))[256]
    for step in list(balance_steps(sequences, per_rank=4, ranks=8))[:-2]:
        costs = Counter()
        for rank, pieces in step:
            costs[rank] += sum(piece.length**2 for piece in pieces)
        assert Counter(rank for rank, _ in step) == dict.fromkeys(range(8), 4)
        assert max(costs.values()) < 1.05 * min(costs.values())


def test_packs_each_token_once_into_contiguous_sequences(spark, tokenizer, encoder):
    rows = ROWS + [(7, "a hot row")] * 1_500
    packed_df = pack_documents(
        add_conflicting_columns(make_documents_df(spark, rows)), encoder, SMALL_POOLS
    )
    actual, sequences = Counter(), defaultdict(bytes)
    for piece in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert len(sequences[piece.sequence_id]) == 4 * piece.offset
        assert 0 < len(ids) == piece.length <= piece.tier - piece.offset
        sequences[piece.sequence_id] += piece.ids
    encoded_docs = [
        (doc_id, [*encode_token_ids(tokenizer, text), 2]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    assert (
        dict(collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


def test_duplicate_rows_are_distributed_across_pools(spark, encoder):
    packed_df = pack_documents(
        make_documents_df(spark, [(None, None)] * 9_001), encoder, SMALL_POOLS
    )
    pool_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in collect_tuples(packed_df, "sequence_id")
    )
    assert pool_sizes.total() == 9_001 and max(pool_sizes.values()) < 1_500


def test_packing_is_independent_of_partitioning(spark, encoder):
    documents = make_documents_df(spark, ROWS)
    repartitioned_df = make_documents_df(spark, ROWS[::-1]).repartition(5)
    expected = collect_tuples(pack_documents(documents, encoder, SMALL_POOLS))
    assert_rows(pack_documents(repartitioned_df, encoder, SMALL_POOLS), expected)
    assert pack_documents(make_documents_df(spark, []), encoder, SMALL_POOLS).isEmpty()


def test_query_pads_at_most_one_sequence(spark, data_dirs, tokenizer):
    texts = collect_tuples(
        queries.read_table(spark, data_dirs["small"], "documents"), "doc_id", "text"
    )
    ids = {
        doc_id: np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        for doc_id, text in texts
    }
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, data_dirs["small"]).collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
    assert sequence_lengths.total() == sum(map(len, ids.values()))
    assert sum(length != tier for (_, tier), length in sequence_lengths.items()) <= 1
