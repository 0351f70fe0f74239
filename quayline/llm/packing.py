"""Pack documents into training sequences of several context sizes.

Documents are hash-partitioned into pools of a few megabytes, which mixes their sources and spreads
out duplicates. Within a pool:

1. Documents are split at the largest size, and each piece goes to the shortest tier that fits it.
2. Tiers are packed longest first; a sequence greedily takes its tier's longest pieces that fit.
3. Remaining capacity is filled the same way from shorter tiers, and finally with a prefix of the
   shortest remaining piece, so only the last sequence of a pool has any padding.
4. A tier's sequences are sorted by attention cost and grouped into steps. Every rank in a step
   gets the same number of tokens and about the same cost.

See Yao et al., "Hierarchical Balance Packing", 2025.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.documents import sanitize_text
from quayline.llm.tasks import Columns, iter_chunks, map_batches
from quayline.llm.token_ids import Encoder
from quayline.operators.joins import lookup_join
from quayline.workspace import materialize, scratch_table

# Per-row overhead added to the text size, so that a pool of empty texts is also bounded.
ROW_BYTES = 64

# Duplicates of a row that would overflow a pool are split into shards, sized so this many fill one.
SHARES_PER_POOL = 2

_PIECE_COLUMNS = {
    "start": "bigint",
    "length": "bigint",
    "ids": "binary",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "tier": "int",
    "step_id": "bigint",
    "rank": "int",
}


@dataclass(frozen=True)
class PackingOptions:
    """``tiers`` are the context sizes in ascending order; ``end_id`` is appended to each document.

    A step gives each of ``ranks`` devices as many tokens as the longest tier holds. Each pool of
    ``pool_bytes`` of text leaves one padded sequence, and one partial step per tier.
    """

    end_id: int
    tiers: tuple[int, ...] = (256, 1024, 4096)
    ranks: int = 8
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        ascending = self.tiers and list(self.tiers) == sorted(set(self.tiers))
        if not ascending or any(
            tier < 1 or self.tiers[-1] % tier for tier in self.tiers
        ):
            raise ValueError("Tiers must ascend, and each must divide the longest")


class Piece(NamedTuple):
    """A span of ``length`` token ids at ``start``. ``document`` is an index into the pool."""

    length: int
    document: int
    start: int


def pack_documents(
    documents: DataFrame, encoder: Encoder, options: PackingOptions
) -> DataFrame:
    """Pack documents and return one row per piece. Every token belongs to exactly one piece.

    A piece has its ``doc_id``, its ``start`` and ``length`` within that document's ``doc_tokens``,
    and its ``ids`` as little-endian unsigned 32-bit integers. It sits at ``offset`` in the sequence
    ``sequence_id`` of size ``tier``, which device ``rank`` reads in step ``step_id``. Sequence and
    step ids are unique but not consecutive.

    A null or empty text encodes to just the end id, and duplicate rows are packed once per
    occurrence. Ties are broken by the hash of id and text, so the result does not depend on input
    order or partitioning, and task retries produce the same rows. Texts are never truncated. Other
    columns are ignored, and empty input gives empty output.
    """
    rows = documents.select("doc_id", sanitize_text().alias("text"))
    pools = _assign_pools(rows, options.pool_bytes).repartition("pool")
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)
    return map_batches(
        pools.sortWithinPartitions("pool", "draw", "doc_id"),
        lambda batches: _pack_pools(batches, encoder_bc.value, options),
        {"doc_id": dict(rows.dtypes)["doc_id"], **_PIECE_COLUMNS},
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and ``piece_lengths`` for attention masking."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("step_id", "rank", "sequence_id", "tier")
    return sequences.agg(
        F.aggregate(ordered["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        ordered["length"].alias("piece_lengths"),
    )


def fill_tiers(
    lengths: Iterable[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents of the given lengths and return the sequences for each tier."""
    pending: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def enqueue(piece: Piece) -> None:
        insort(pending[tiers[bisect_left(tiers, piece.length)]], piece)

    def fill_sequence(remaining: int, queues: list[list[Piece]]) -> Iterator[Piece]:
        for queue in queues:
            while fit_count := bisect_left(queue, (remaining + 1,)):
                remaining -= queue[fit_count - 1].length
                yield queue.pop(fit_count - 1)
        if remaining and (
            lowest_tier_queue := next(filter(None, reversed(queues)), None)
        ):
            length, doc_index, start = lowest_tier_queue.pop(0)
            enqueue(Piece(length - remaining, doc_index, start + remaining))
            yield Piece(remaining, doc_index, start)

    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(min(length - start, tiers[-1]), doc_index, start))
    sequences: dict[int, list[list[Piece]]] = {tier: [] for tier in reversed(tiers)}
    for tier, tier_sequences in sequences.items():
        eligible_queues = [pending[size] for size in reversed(tiers) if size <= tier]
        while pending[tier]:
            tier_sequences.append(list(fill_sequence(tier, eligible_queues)))
    return sequences


def balance_steps(
    sequences: list[list[Piece]], per_rank: int, ranks: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group sequences of similar cost into steps and assign them to ranks in zigzag order."""
    by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    zigzag_ranks = [*range(ranks), *reversed(range(ranks))] * per_rank
    for start in range(0, len(by_cost), per_rank * ranks):
        yield list(zip(zigzag_ranks, by_cost[start : start + per_rank * ranks]))


def _assign_pools(rows: DataFrame, pool_bytes: int) -> DataFrame:
    """Add each row's ``pool``, its sort hash ``draw``, and its number of ``copies``.

    Duplicate rows share a hash. Hot keys that would overflow a pool are aggregated to a count,
    which is split into shards that each get a salted hash.
    """
    row_size = F.octet_length("text") + ROW_BYTES
    copies = F.count("*").alias("copies")
    hashed = rows.withColumns(
        {"draw": F.xxhash64("doc_id", "text"), "copies": F.lit(1)}
    )
    with scratch_table(
        hashed.groupBy("draw").agg(copies, F.sum(row_size).alias("bytes"))
    ) as stats:
        total_bytes = stats.agg(F.sum("bytes")).first()[0] or 1
        is_hot = (F.col("copies") > 1) & (F.col("bytes") > pool_bytes)
        hot_keys = materialize(stats.filter(is_hot).select("draw"))
    if not hot_keys.isEmpty():
        hot = lookup_join(hashed, hot_keys, ["draw"], "left_semi").groupBy(
            "doc_id", "text", "draw"
        )
        copies_per_shard = F.ceil(pool_bytes / SHARES_PER_POOL / row_size)
        shard_starts = F.explode(
            F.sequence(F.lit(0), F.col("copies") - 1, copies_per_shard)
        )
        updates = {
            "draw": F.xxhash64("draw", "first"),
            "copies": F.least(copies_per_shard, F.col("copies") - F.col("first")),
        }
        shards = (
            hot.agg(copies)
            .withColumn("first", shard_starts)
            .withColumns(updates)
            .drop("first")
        )
        hashed = lookup_join(hashed, hot_keys, ["draw"], "left_anti").unionByName(
            shards
        )
    return hashed.withColumn(
        "pool", F.pmod("draw", F.lit(math.ceil(total_bytes / pool_bytes)))
    )


class _EncodedDocument(NamedTuple):
    pool: int
    doc_id: object
    ids: np.ndarray


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_EncodedDocument]:
    for chunk in iter_chunks(batches, 2 << 20):
        ids, offsets = encoder.encode(chunk["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        tokens = np.split(terminated_ids, offsets[1:-1] + np.arange(1, chunk.num_rows))
        documents = map(
            _EncodedDocument,
            chunk["pool"].to_pylist(),
            chunk["doc_id"].to_pylist(),
            tokens,
        )
        for document, copies in zip(documents, chunk["copies"].to_pylist()):
            yield from repeat(document, copies)


def _split_pool(
    pool: Iterable[_EncodedDocument], max_ids: int
) -> Iterator[list[_EncodedDocument]]:
    """Yield the pool as one chunk, or several if huge texts or many shards made it oversized."""
    chunk, chunk_size = [], 0
    for document in pool:
        if chunk_size > max_ids:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(document)
        chunk_size += len(document.ids) + ROW_BYTES
    yield chunk


def _pack_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, options: PackingOptions
) -> Iterator[Columns]:
    encoded = _encode(batches, encoder, options.end_id)
    for pool_id, pool in groupby(encoded, lambda document: document.pool):
        sequence_ids = count(pool_id << 32)
        step_ids = count(pool_id << 32)
        for chunk in _split_pool(pool, 2 * options.pool_bytes):
            yield list(zip(*_place_pieces(chunk, options, sequence_ids, step_ids)))


def _place_pieces(
    documents: list[_EncodedDocument],
    options: PackingOptions,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple]:
    sequences_by_tier = fill_tiers(
        (len(document.ids) for document in documents), options.tiers
    )
    for tier, sequences in sequences_by_tier.items():
        steps = balance_steps(sequences, options.tiers[-1] // tier, options.ranks)
        for step, step_id in zip(steps, step_ids):
            for (rank, pieces), sequence_id in zip(step, sequence_ids):
                offset = 0
                for length, doc_index, start in pieces:
                    _, doc_id, ids = documents[doc_index]
                    piece_fields = (
                        start,
                        length,
                        ids[start : start + length].tobytes(),
                        len(ids),
                    )
                    yield doc_id, *piece_fields, sequence_id, offset, tier, step_id, rank
                    offset += length
