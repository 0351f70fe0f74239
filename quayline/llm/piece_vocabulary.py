"""An array-backed SentencePiece vocabulary with piece scores, a byte trie and decoding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from quayline.llm.words import (
    texts_to_buffers,
    buffers_to_binary_array,
    lengths_to_offsets,
)

WORD_MARK = "\u2581"
UNKNOWN_TEXT = "\ufffd"
NO_PIECE = -1

# Unknown characters and byte-fallback pieces score this much below the rarest piece.
FALLBACK_PENALTY = 10.0

# Scores are rounded to multiples of this, so that sums are exact and equal paths tie exactly.
SCORE_STEP = 2.0**-16


class PieceVocabulary:
    """Pieces ordered by id, each with a score and a kind.

    The kinds are ``text``, ``byte`` for ``<0xNN>``, ``unknown`` and ``control``. Texts are not
    normalized apart from a prepended space, so with byte fallback every text round-trips exactly,
    even one that contains the word boundary marker itself.
    """

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], kinds: Sequence[str]
    ) -> None:
        surfaces = [
            _surface_bytes(piece, kind)
            for piece, kind in zip(pieces, kinds, strict=True)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        is_text = np.array(kinds) == "text"
        rounded = np.round(np.asarray(scores) / SCORE_STEP) * SCORE_STEP
        fallback = rounded[is_text].min() - FALLBACK_PENALTY
        # The last entry is the score for NO_PIECE.
        self.scores = np.append(np.where(is_text, rounded, fallback), -np.inf)
        self.unknown_id = list(kinds).index("unknown")
        byte_ids = {
            surfaces[id_][0]: id_ for id_, kind in enumerate(kinds) if kind == "byte"
        }
        self.byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
        )

        # Each trie branch is keyed by parent node * 256 + byte. Branch n leads to node
        # n + 1, and node 0 is the root.
        branches: dict[int, int] = {}
        branch_to_piece: dict[int, int] = {}
        self.joined_bytes = np.zeros((256, 256), bool)
        self.joined_bytes[:, 0x80:0xC0] = True
        for piece_id in np.flatnonzero(is_text).tolist():
            surface, branch = surfaces[piece_id], -1
            for byte in surface:
                branch = branches.setdefault((branch + 1) * 256 + byte, len(branches))
            branch_to_piece[branch] = piece_id
            for pair in zip(surface, surface[1:]):
                self.joined_bytes[pair] = True
        self.branches = pd.Index(list(branches), dtype=np.int64)
        self.branch_pieces = np.full(len(branches), NO_PIECE, np.int32)
        self.branch_pieces[list(branch_to_piece)] = list(branch_to_piece.values())

    @classmethod
    def load(cls, model_file: str) -> PieceVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        A unigram model's scores are log probabilities. A BPE model only has merge ranks, which are
        converted to log probabilities using Zipf's law. Its best segmentation is then the most
        likely one, which may differ from the result of applying its merges.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.get_piece_size())
        kinds = [_piece_kind(model, piece_id) for piece_id in ids]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            is_text = np.array(kinds) == "text"
            zipf_weights = 1 / np.arange(1, is_text.sum() + 1)
            by_rank = np.flatnonzero(is_text)[
                np.argsort(-scores[is_text], kind="stable")
            ]
            scores[by_rank] = np.log(zipf_weights / zipf_weights.sum())
        return cls([model.id_to_piece(piece_id) for piece_id in ids], scores, kinds)

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each id list to text. Unknown or null ids and invalid UTF-8 become U+FFFD."""
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        data, offsets = texts_to_buffers(self._surfaces.take(ids))
        bounds = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = buffers_to_binary_array(data, offsets[bounds]).to_pylist()
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]


def _piece_kind(model: SentencePieceProcessor, piece_id: int) -> str:
    if model.is_unknown(piece_id):
        return "unknown"
    if model.is_control(piece_id) or model.is_unused(piece_id):
        return "control"
    return "byte" if model.is_byte(piece_id) else "text"


def _surface_bytes(piece: str, kind: str) -> bytes:
    if kind == "byte":
        return bytes([int(piece[1:-1], 16)])
    text = {
        "text": piece.replace(WORD_MARK, " "),
        "unknown": UNKNOWN_TEXT,
        "control": "",
    }[kind]
    return text.encode()
