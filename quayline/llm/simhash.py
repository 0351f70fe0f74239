"""Cluster near-duplicate documents with SimHash (Manku, Jain and Das Sarma, WWW 2007).

When split into ``b`` blocks, two fingerprints that differ in at most ``d`` bits match in at least
``b - d`` blocks. Fingerprints are therefore bucketed on every combination of that many blocks, and
the Hamming distance is verified within each bucket. Oversized buckets are split recursively on the
bits not yet in their key, which bounds the bucket size without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayline.frames import frame_from_records, union_all
from quayline.llm.documents import (
    ROW_KEY,
    deduplicate_by_row_key,
    with_row_key,
    sanitize_text,
)
from quayline.llm.tasks import Columns, annotate, iter_chunks, map_batches
from quayline.llm.words import TokenizedTexts
from quayline.operators.graph import connected_components
from quayline.operators.joins import lookup_join
from quayline.workspace import checkpoint, materialize

SHINGLE_SEED = 42

_BUCKET_KEY = ("mask", "block")
_REFINED_MASK_COLUMNS = {"mask": "bigint", "finer": "array<bigint>"}
_SIGNED_BITS = [1 << bit for bit in range(63)] + [-(1 << 63)]
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashOptions:
    """Texts are near-duplicates if their fingerprints differ in at most ``max_distance`` bits.

    ``agreeing_blocks`` and ``bucket_size`` affect only performance. ``agreeing_blocks`` is the
    number of blocks per join key; the defaults produce 20 keys of about 32 bits, which keeps random
    collisions rare up to roughly ten billion texts. Buckets with more than ``bucket_size``
    fingerprints are split further.
    """

    shingle_words: int = 3
    max_distance: int = 3
    agreeing_blocks: int = 3
    bucket_size: int = 2048

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.agreeing_blocks, self.max_distance + 1) < 1:
            raise ValueError(
                "Shingles and keys cannot be empty, nor the distance negative"
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "No bucket can be cut below 2 ** max_distance fingerprints"
            )


def with_simhash(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``simhash`` of the bits that are set in over half of the text's shingle hashes.

    Shingles are weighted by frequency, and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return annotate(documents, [sanitize_text()], compute, {"simhash": "bigint"})


def find_near_duplicates(
    documents: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component, and is null only if
    all ids in it are null. Texts with no words share fingerprint 0 and are matched like any others.
    Texts are not truncated, and duplicate input rows produce duplicate output rows. Other columns
    are ignored, and empty input returns no rows.
    """
    return _with_representatives(documents, options).select(
        "doc_id",
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    The row with the smallest id is kept, with ties broken by the smallest text hash.
    """
    representatives = _with_representatives(documents, options).filter(
        F.col("doc_id").eqNullSafe(F.col("keeper.doc_id"))
        & (F.col("text_hash") == F.col("keeper.text_hash"))
    )
    return deduplicate_by_row_key(
        documents, representatives.groupBy(*ROW_KEY).agg(F.count("*").alias("rows"))
    )


def link_fingerprints(
    fingerprints: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting near-duplicates among distinct ``simhash`` values.

    The edges preserve connectivity rather than list every match: a bucket produces fewer edges than
    it has members, regardless of how many of its pairs match.
    """
    initial_masks = _refine_mask(0, options.agreeing_blocks, options.max_distance)
    entries = _assign_buckets(fingerprints, F.lit(initial_masks).cast("array<bigint>"))
    finalized = []
    while True:
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > options.bucket_size)
        )
        # Safe to collect: the number of masks is bounded by the options, not by the data size.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        finalized.append(lookup_join(entries, oversized, _BUCKET_KEY, "left_anti"))
        refined = [
            (mask, _refine_mask(mask, 1, options.max_distance)) for mask in masks
        ]
        refined = frame_from_records(
            fingerprints.sparkSession, refined, _REFINED_MASK_COLUMNS
        )
        members = lookup_join(entries, oversized, _BUCKET_KEY, "left_semi").join(
            F.broadcast(refined), "mask"
        )
        entries = materialize(_assign_buckets(members, F.col("finer")).distinct())

    buckets = (
        union_all([*finalized, entries]).repartition(*_BUCKET_KEY).groupBy(*_BUCKET_KEY)
    )
    candidates = buckets.agg(F.collect_list("simhash").alias("members")).filter(
        F.size("members") > 1
    )
    verify = partial(_verified_edges, max_distance=options.max_distance)
    return map_batches(
        candidates.select("members"), verify, {"source": "bigint", "target": "bigint"}
    )


def _with_representatives(documents: DataFrame, options: SimHashOptions) -> DataFrame:
    """Return each row's key and ``simhash``, plus its component representative's key as ``keeper``."""
    hashed = with_simhash(with_row_key(documents), options.shingle_words)
    hashed = materialize(hashed.select(*ROW_KEY, "simhash"))
    edges = materialize(link_fingerprints(hashed.select("simhash").distinct(), options))
    clustered = lookup_join(hashed, connected_components(edges), {"simhash": "node"})
    clustered = checkpoint(
        clustered.withColumn("component", F.coalesce("component", "simhash"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("rank"), *ROW_KEY)
    representatives = clustered.groupBy("component").agg(
        F.min(sort_key).alias("keeper")
    )
    return lookup_join(clustered, representatives, ["component"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = TokenizedTexts(pc.ascii_lower(texts))
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    starts = np.concatenate(
        [words.window_starts(shingle_words), words.bounds[short_texts]]
    )
    text_indices = words.text_of[starts]
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(starts)
    )

    # A histogram of byte values costs an eighth as much as counting each bit separately.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _refine_mask(mask: int, key_blocks: int, max_distance: int) -> list[int]:
    """Return ``mask`` extended with each combination of ``key_blocks`` blocks of its unset bits."""
    unset_bits = [bit for bit in _SIGNED_BITS if not mask & bit]
    block_count = key_blocks + max_distance
    blocks = [sum(unset_bits[offset::block_count]) for offset in range(block_count)]
    return [mask | sum(selected) for selected in combinations(blocks, key_blocks)]


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.select("simhash", F.explode(masks).alias("mask"))
    return entries.withColumn("block", F.col("simhash").bitwiseAND(F.col("mask")))


def _verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        members = chunk["members"].flatten().to_numpy()
        bucket_sizes = chunk["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left_indices = np.arange(len(members))
        for offset in range(1, bucket_sizes.max()):
            left_indices = left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
            differing_bits = (
                members[left_indices] ^ members[left_indices + offset]
            ).view(np.uint64)
            matched = left_indices[np.bitwise_count(differing_bits) <= max_distance]
            _union_pairs(roots, node_indices[matched], node_indices[matched + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes[non_roots], nodes[roots[non_roots]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. ``roots`` maps a node to its set's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
