"""Batch-encode texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayline.llm.words import TokenizedTexts, texts_to_buffers

# About 130 MB. Once the cache is full, misses are rare words, which are re-encoded each time.
WORD_CACHE_SIZE = 800_000
MAX_CACHED_WORD_LENGTH = 40

WORDS_PER_CALL = 128

_ID_BYTES = 4
_SEPARATOR = b"~ "
_PROBE_TEXT = b" Two  words,\nthen\t3 more. "


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, padding or truncation.

    If a tokenizer discards whitespace between words, encoding a text is equivalent to encoding each
    word separately. For such tokenizers, ``by_word`` caches ids per word, which is many times faster.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._by_word = by_word
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._remembered: dict[bytes, bytes] = {}
        self._separator_ids = self._ids(_SEPARATOR.decode())
        if by_word and self._one_by_one([_PROBE_TEXT]) != [
            b"".join(self._one_by_one(_PROBE_TEXT.split()))
        ]:
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it cannot go by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._by_word:
            words = TokenizedTexts(texts)
            vocabulary, codes = words.vocabulary()
            distinct_words = vocabulary.to_numpy(zero_copy_only=False).tolist()
            data, offsets = texts_to_buffers(self._of_words(distinct_words).take(codes))
            offsets = offsets[words.bounds]
        else:
            packed_ids = self._one_by_one(texts.cast(pa.large_binary()).to_pylist())
            data, offsets = texts_to_buffers(pa.array(packed_ids, pa.large_binary()))
        return data.view(np.uint32), offsets // _ID_BYTES

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _one_by_one(self, texts: list[bytes]) -> list[bytes]:
        return [self._ids(text.decode()).tobytes() for text in texts]

    def _together(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one separator-delimited text, at half the cost of separate calls."""
        ids = self._ids((_SEPARATOR.join(words) + _SEPARATOR).decode())
        ends = (np.nonzero(ids[:, None] == self._separator_ids)[0] * _ID_BYTES).tolist()
        if len(ends) != len(words):
            return self._one_by_one(words)
        packed_ids = ids.tobytes()
        starts = [0, *(end + _ID_BYTES for end in ends)]
        return [packed_ids[start:end] for start, end in zip(starts, ends)]

    def _of_words(self, words: list[bytes]) -> pa.Array:
        packed_ids = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            has_capacity = len(self._remembered) < WORD_CACHE_SIZE
            for index, ids in zip(
                indices, self._together([words[index] for index in indices])
            ):
                packed_ids[index] = ids
                if has_capacity and len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                    self._remembered[words[index]] = ids
        return pa.array(packed_ids, pa.large_binary())
