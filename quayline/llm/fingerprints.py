"""Fingerprint documents to find the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table, or IBLT (Goodrich and Mitzenmacher, 2011;
Eppstein et al., SIGCOMM 2011). Each paragraph's digest is added to three cells. Subtracting one
table from another cancels all shared paragraphs, and the rest are decoded by peeling pure cells,
which hold a single digest. If decoding fails, it is retried with larger tables.

A paragraph is a non-blank line with leading and trailing whitespace stripped. Each occurrence of a
duplicate paragraph counts, and order is ignored.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest, xxh32_intdigest

from quayline.functions.columns import named
from quayline.llm.documents import sanitize_text
from quayline.llm.tasks import Columns, annotate

# A table has three rows of this many cells, enough to decode about a dozen differing paragraphs.
WIDTH = 8
WIDTH_GROWTH_FACTOR = 4

# A cell is a 128-bit sum. From high to low bits: 32-bit checksum, 64-bit digest, 32-bit count.
_CELL_BYTES = 16
_CELL_MASK = 2**128 - 1
_DIGEST_MASK = 2**64 - 1
_COUNT_MASK = 2**32 - 1

_COMPARISON_SCHEMA = (
    "struct<fingerprint: string, likeness: double,"
    " removed: array<string>, added: array<string>, attempts: int>"
)


class Difference(NamedTuple):
    """Paragraph digests only in the first version (``removed``) or only in the second (``added``)."""

    removed: list[int]
    added: list[int]


def with_fingerprint(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add a fixed-size, Base64-encoded ``fingerprint`` of each text.

    Null, empty and blank texts have no paragraphs and share the all-zero fingerprint.
    """
    return with_comparisons(documents, [], width)


def with_comparisons(
    documents: DataFrame, versions: Sequence[str], width: int = WIDTH
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and a ``versus_<name>`` struct per column in ``versions``.

    Each struct holds the version's ``fingerprint``, the sorted hex digests of its ``removed`` and
    ``added`` paragraphs, and the number of decoding ``attempts``. ``likeness`` is the Jaccard
    similarity of the paragraphs, or 1 if neither text has any. Null texts are treated as empty, and
    long ones are not truncated. Rows are compared independently, including duplicates, and empty
    input produces no rows. Other columns are preserved unless they share an output column's name.
    """
    inputs = [sanitize_text(named(name)) for name in ("text", *versions)]
    output_schema = {
        "fingerprint": "string",
        **{f"versus_{name}": _COMPARISON_SCHEMA for name in versions},
    }
    return annotate(
        documents, inputs, partial(_compare_all, width=width), output_schema
    )


def subtract_fingerprints(first: str, second: str) -> Difference | None:
    """Diff two stored fingerprints of equal width. Return None if they differ too much to decode."""
    return _peel(_decode_fingerprint(first), _decode_fingerprint(second))


def paragraph_digests(text: str) -> list[int]:
    """Return one 64-bit digest per paragraph, with a distinct digest for each duplicate."""
    paragraph_counts = Counter(
        filter(None, map(bytes.strip, text.encode().split(b"\n")))
    )
    return [
        xxh3_64_intdigest(paragraph, occurrence)
        for paragraph, count in paragraph_counts.items()
        for occurrence in range(count)
    ]


def _entry(digest: int, width: int) -> tuple[int, tuple[int, int, int]]:
    """Return a digest's packed value and its cell index in each row, using ``width`` as hash seed."""
    key = digest.to_bytes(8, "little")
    key_hash = xxh3_128_intdigest(key, width)
    indices = (
        key_hash % width,
        width + (key_hash >> 43) % width,
        2 * width + (key_hash >> 86) % width,
    )
    return xxh32_intdigest(key) << 96 | digest << 32 | 1, indices


def _build_iblt(digests: list[int], width: int) -> list[int]:
    cells = [0] * (3 * width)
    for digest in digests:
        value, indices = _entry(digest, width)
        for index in indices:
            cells[index] += value
    return cells


def _encode_fingerprint(cells: list[int]) -> str:
    packed = [(cell & _CELL_MASK).to_bytes(_CELL_BYTES, "big") for cell in cells]
    return b64encode(b"".join(packed)).decode()


def _decode_fingerprint(fingerprint: str) -> list[int]:
    packed = b64decode(fingerprint)
    starts = range(0, len(packed), _CELL_BYTES)
    return [
        int.from_bytes(packed[start : start + _CELL_BYTES], "big") for start in starts
    ]


def _peel(first: list[int], second: list[int]) -> Difference | None:
    cells = [
        (left - right) & _CELL_MASK for left, right in zip(first, second, strict=True)
    ]
    difference = Difference([], [])
    pending = list(range(len(cells)))
    # Each digest permanently empties a cell, so more digests than cells implies a checksum collision.
    while pending and len(difference.removed) + len(difference.added) < len(cells):
        cell = cells[pending.pop()]
        if cell & _COUNT_MASK not in (1, _COUNT_MASK):
            continue
        is_removed = cell & _COUNT_MASK == 1
        content = cell if is_removed else -cell & _CELL_MASK
        digest = content >> 32 & _DIGEST_MASK
        expected, indices = _entry(digest, len(cells) // 3)
        if expected == content:
            (difference.removed if is_removed else difference.added).append(digest)
            for index in indices:
                cells[index] = (cells[index] - cell) & _CELL_MASK
            pending += indices
    return None if any(cells) else difference


def _compare(digests: list[int], cells: list[int], version: str) -> tuple:
    width = len(cells) // 3
    attempts = 1
    version_digests = paragraph_digests(version)
    version_cells = _build_iblt(version_digests, width)
    difference = _peel(cells, version_cells)
    while difference is None:
        width = width * WIDTH_GROWTH_FACTOR
        attempts = attempts + 1
        difference = _peel(
            _build_iblt(digests, width), _build_iblt(version_digests, width)
        )
    intersection = len(digests) - len(difference.removed)
    union = len(digests) + len(difference.added)
    removed, added = (
        [f"{digest:016x}" for digest in sorted(side)] for side in difference
    )
    return (
        _encode_fingerprint(version_cells),
        intersection / union if union else 1.0,
        removed,
        added,
        attempts,
    )


def _compare_all(texts: pa.Array, *versions: pa.Array, width: int) -> Columns:
    digests = [paragraph_digests(text) for text in texts.to_pylist()]
    tables = [_build_iblt(text_digests, width) for text_digests in digests]
    comparisons = [
        list(map(_compare, digests, tables, version.to_pylist()))
        for version in versions
    ]
    return [list(map(_encode_fingerprint, tables)), *comparisons]
