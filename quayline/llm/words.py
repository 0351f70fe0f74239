"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items of these lengths, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. Inverse of ``texts_to_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``. Word ``w`` is stored in
    ``data[starts[w]:ends[w]]``, where text ``t`` starts at ``offsets[t]`` and a space follows it.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.data, self.offsets = texts_to_buffers(padded)
        self._in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _spaced(self) -> tuple[np.ndarray, np.ndarray]:
        data = self.data.copy()
        mask = self._in_word.copy()
        data[self.ends], mask[self.ends] = SPACE, True
        return data[mask], lengths_to_offsets(self.ends - self.starts + 1)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, each with a trailing space, and every word's index in them."""
        encoded = buffers_to_binary_array(*self._spaced).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.bounds[1:][self.text_of]
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Join the words of each [start, stop) range with single spaces. No range may be empty."""
        data, offsets = self._spaced
        buffer = data.tobytes()
        ranges = zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
        return [buffer[start:end] for start, end in ranges]
