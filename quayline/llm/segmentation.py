"""Encode whole documents as their N-best SentencePiece segmentations, and decode ids to text.

A piece cannot span a byte pair that appears in no vocabulary piece. A text's lattice therefore
splits into short independent spans, mostly words, and each distinct span is scored only once per
chunk of texts. A document's N-best paths can differ from the best path only in the N - 1 spans with
the smallest score margins, so the backward search is limited to those spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.documents import sanitize_text
from quayline.llm.piece_lattice import Lattice
from quayline.llm.piece_vocabulary import PieceVocabulary
from quayline.llm.tasks import Columns, annotate
from quayline.llm.words import texts_to_buffers, buffers_to_binary_array

_EDIT_SCHEMA = "struct<start: int, length: int, ids: array<int>>"
_ENCODING_COLUMNS = {
    "ids": "array<int>",
    "score": "double",
    "alternatives": f"array<struct<score: double, edits: array<{_EDIT_SCHEMA}>>>",
    "round_trip": "boolean",
}


def with_segmentations(
    documents: DataFrame, vocabulary: PieceVocabulary, n_best: int
) -> DataFrame:
    """Add the ``ids`` and log ``score`` of each text's best segmentation, and its ``alternatives``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations in rank order. They share
    nearly all ids with the best one, so each stores only its ``score`` and its ``edits``: the
    ``ids`` that replace ``length`` ids of the best path at ``start``. Use ``all_segmentations`` to
    expand them. ``round_trip`` is true if decoding the best segmentation reproduces the text.

    A null or empty text has no ids, a score of 0 and no alternatives. Ties go to the path whose
    last pieces are shortest. Control pieces are never emitted. Every row, including duplicates, is
    encoded without truncation, and empty input returns no rows. Other columns are preserved unless
    a result column has the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> Columns:
        return _encode(texts, broadcast_vocab.value, n_best)

    return annotate(
        documents, [sanitize_text()], encode, _ENCODING_COLUMNS, chunk_bytes=2 << 20
    )


def all_segmentations() -> Column:
    """Return the ``score`` and full ``ids`` of every path found by ``with_segmentations``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_path(path: Column) -> Column:
        ids = F.aggregate(F.reverse(path["edits"]), F.col("ids"), apply_edit)
        return F.struct(path["score"].alias("score"), ids.alias("ids"))

    return F.array_prepend(
        F.transform("alternatives", expand_path), F.struct("score", "ids")
    )


def with_decoded(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    Null lists and control ids decode to an empty string. Null ids, out-of-vocabulary ids and
    invalid UTF-8 bytes decode to U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    output_types = {"decoded": "string"}
    return annotate(
        df,
        [F.col("ids")],
        lambda ids: [broadcast_vocab.value.decode(ids)],
        output_types,
    )


def _encode(texts: pa.Array, vocabulary: PieceVocabulary, n_best: int) -> Columns:
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = texts_to_buffers(prefixed)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined_bytes.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    span_offsets = np.flatnonzero(is_boundary)
    encoded_spans = buffers_to_binary_array(data, span_offsets).dictionary_encode()
    lattice = Lattice(encoded_spans.dictionary, vocabulary)
    span_codes = encoded_spans.indices.to_numpy()

    best_ids = lattice.best_ids.take(span_codes)
    bounds = np.searchsorted(span_offsets, offsets)
    id_offsets = best_ids.offsets.to_numpy()
    ids = best_ids.values.to_numpy()
    id_lists = pa.ListArray.from_arrays(id_offsets[bounds], best_ids.values)
    scores = np.diff(np.append(0.0, lattice.best_scores[span_codes].cumsum())[bounds])

    def iter_alternatives(
        span_start: int, span_stop: int, score: float
    ) -> Iterator[tuple]:
        margins = lattice.margins[span_codes[span_start:span_stop]]
        span_indices = span_start + _smallest_margin_indices(margins, n_best - 1)
        if not len(span_indices):
            return
        starts = id_offsets[span_indices].tolist()
        stops = id_offsets[span_indices + 1].tolist()
        original_ids = [ids[start:end].tolist() for start, end in zip(starts, stops)]
        text_offset = id_offsets.item(span_start)
        for loss, path in lattice.paths(span_codes[span_indices]):
            changes = zip(starts, original_ids, path)
            if edits := [
                (pos - text_offset, len(old), new)
                for pos, old, new in changes
                if new != old
            ]:
                yield score - loss, edits

    alternatives = map(
        iter_alternatives, bounds[:-1].tolist(), bounds[1:].tolist(), scores.tolist()
    )
    next_best = [list(islice(paths, n_best - 1)) for paths in alternatives]
    return (
        id_lists,
        scores,
        next_best,
        pc.equal(pa.array(vocabulary.decode(id_lists)), texts),
    )


def _smallest_margin_indices(margins: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of up to ``k`` smallest finite margins; ties go to the lowest index."""
    margins, indices = np.append(margins, np.inf), []
    while len(indices) < k and margins[index := margins.argmin()] < np.inf:
        margins[index] = np.inf
        indices.append(index)
    return np.array(sorted(indices), np.int64)
