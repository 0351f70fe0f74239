"""N-best search over a piece lattice: forward Viterbi, backward A* (Nagata, 1994)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa

from quayline.llm.piece_vocabulary import NO_PIECE, PieceVocabulary
from quayline.llm.words import texts_to_buffers

# With fewer segments than this left to score, a plain loop is faster than array operations.
SMALL_BATCH_SEGMENTS = 8

_NO_PATH = (-np.inf, 1, NO_PIECE)


class Lattice:
    """All possible tokenizations of a batch of UTF-8 text segments.

    Segments are concatenated, and node ``n`` is the position before byte ``n``. A node on the
    boundary between two segments counts as the end of the first.
    """

    def __init__(self, segments: pa.Array, vocabulary: PieceVocabulary) -> None:
        data, self._offsets = texts_to_buffers(segments)
        self._scores = vocabulary.scores
        self._pieces = _match_pieces(data, self._offsets, vocabulary)
        self._forward = np.zeros(len(data) + 1)
        last_lengths, margins = self._viterbi()
        self.best_ids = self._trace_back(last_lengths)
        self.best_scores = self._forward[self._offsets[1:]]
        # Score gap between each segment's best and second-best paths; infinite if there is no second.
        self.margins = margins[self._offsets[1:]]

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray]:
        """Score the best path to every node, advancing all segments one byte at a time."""
        sizes = np.diff(self._offsets)
        starts_by_size = self._offsets[:-1][np.argsort(-sizes, kind="stable")]
        active_counts = len(sizes) - np.bincount(sizes).cumsum()
        active_counts = active_counts[active_counts >= SMALL_BATCH_SEGMENTS]
        last_lengths = np.zeros(len(self._forward), np.int64)
        margins = np.full(len(self._forward), np.inf)
        for depth, active_count in enumerate(active_counts.tolist(), start=1):
            nodes = starts_by_size[:active_count] + depth
            rows = np.arange(active_count)
            lengths = np.arange(1, min(depth, self._pieces.shape[1]) + 1)
            totals = self._scores[self._pieces[nodes, : len(lengths)]]
            totals[:, : depth - 1] += self._forward[
                nodes[:, None] - lengths[: depth - 1]
            ]
            best_indices = totals.argmax(axis=1)
            self._forward[nodes] = best = totals[rows, best_indices]
            last_lengths[nodes] = best_lengths = best_indices + 1
            totals[rows, best_indices] = -np.inf
            prev_margin = np.where(
                best_lengths < depth, margins[nodes - best_lengths], np.inf
            )
            # A node inside a multi-byte character is unreachable and has no margin.
            margin = np.where(best > -np.inf, best, np.inf) - totals.max(axis=1)
            margins[nodes] = np.minimum(margin, prev_margin)

        for segment in np.flatnonzero(sizes > len(active_counts)):
            start, end = self._offsets[segment : segment + 2].tolist()
            for node in range(start + len(active_counts) + 1, end + 1):
                edges = sorted(self._ways_into(node, start), key=lambda edge: -edge[0])
                (best, length, _), (second_best, _, _), *_ = *edges, _NO_PATH, _NO_PATH
                prev_margin = (
                    margins.item(node - length) if node - length > start else np.inf
                )
                self._forward[node], last_lengths[node] = best, length
                margins[node] = min(prev_margin, best - second_best)
        return last_lengths, margins

    def _ways_into(self, node: int, start: int) -> Iterator[tuple[float, int, int]]:
        """Yield the best path score, piece length and piece id for each edge into ``node``."""
        for length, piece in enumerate(self._pieces[node].tolist(), start=1):
            if piece != NO_PIECE:
                prefix_score = (
                    self._forward.item(node - length) if node - length > start else 0.0
                )
                yield prefix_score + self._scores.item(piece), length, piece

    def _trace_back(self, last_lengths: np.ndarray) -> pa.ListArray:
        on_path = np.zeros(len(self._forward), bool)
        starts = self._offsets[:-1]
        nodes = self._offsets[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - last_lengths[nodes]
            starts, nodes = starts[nodes > starts], nodes[nodes > starts]
        ends = np.flatnonzero(on_path)
        ids = self._pieces[ends, last_lengths[ends] - 1]
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, self._offsets, "right"), ids
        )

    def paths(self, segments: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield every path through the concatenated segments, best first: (loss, ids per segment).

        The search runs backward. A node's forward score is the best possible prefix score, so the
        A* heuristic is exact: a partial path's final loss is known and no expansion is wasted.
        """
        starts = self._offsets[segments].tolist()
        ends = self._offsets[1:][segments].tolist()
        # Break ties in LIFO order, so that equal losses do not widen the search.
        tie_breaker = count(0, -1)
        heap = [(0.0, 0, len(ends) - 1, ends[-1], None)]
        while heap:
            loss, _, segment, node, suffix = heappop(heap)
            if node == starts[segment]:
                if segment == 0:
                    yield loss, _chain_to_ids(suffix, len(ends))
                    continue
                segment, node = segment - 1, ends[segment - 1]
            for score, length, piece in self._ways_into(node, starts[segment]):
                priority = loss + self._forward.item(node) - score, next(tie_breaker)
                heappush(
                    heap, (*priority, segment, node - length, (segment, piece, suffix))
                )


def _chain_to_ids(chain: tuple | None, segment_count: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(segment_count)]
    while chain:
        segment, piece, chain = chain
        ids[segment].append(piece)
    return ids


def _match_pieces(
    data: np.ndarray, offsets: np.ndarray, vocabulary: PieceVocabulary
) -> np.ndarray:
    """Build a table where ``[node, length - 1]`` is the ``length``-byte piece ending at ``node``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    nodes = char_starts
    branches = np.full(len(char_starts), -1)
    by_length = []
    while len(nodes):
        branches = vocabulary.branches.get_indexer((branches + 1) * 256 + data[nodes])
        nodes = nodes[branches >= 0] + 1
        branches = branches[branches >= 0]
        by_length.append((nodes, vocabulary.branch_pieces[branches]))
        can_extend = ~is_boundary[nodes]
        nodes = nodes[can_extend]
        branches = branches[can_extend]
    pieces = np.full((len(data) + 1, max(len(by_length), 4)), NO_PIECE, np.int32)
    for column, (ends, ids) in enumerate(by_length):
        pieces[ends, column] = ids

    sizes = np.diff(char_starts, append=len(data))
    is_unknown = pieces[char_starts + sizes, sizes - 1] == NO_PIECE
    if vocabulary.byte_ids is None:
        pieces[(char_starts + sizes)[is_unknown], sizes[is_unknown] - 1] = (
            vocabulary.unknown_id
        )
    else:
        positions = np.flatnonzero(np.repeat(is_unknown, sizes))
        pieces[positions + 1, 0] = vocabulary.byte_ids[data[positions]]
    return pieces
