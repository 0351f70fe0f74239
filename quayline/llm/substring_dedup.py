"""Remove duplicate substrings from documents using seed-and-extend matching.

1. *Winnow* (Schleimer, Wilkerson and Aiken, SIGMOD 2003). In each window of ``min_words`` words,
   select the n-gram of ``anchor_words`` words with the lowest hash as the anchor. Identical windows
   get the same anchor and adjacent ones usually share it, so only about one word in thirteen starts
   an anchor.
2. *Seed.* Join documents on their anchors. An anchor that occurs more than once is a seed.
3. *Extend.* Shuffle the occurrences of a seed, with their context, to the same partition. Compare
   them all at once, word by word in both directions, by refining them into equivalence classes.
4. Merge overlapping or adjacent matches of at least ``min_words`` words into maximal repeats.

To avoid skew, the windows of a hot seed are partitioned by window hash instead of by anchor. Once a
task has emitted a window twice, it marks all further copies as repeats without comparing them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayline.frames import ColumnTypes
from quayline.llm.documents import ROW_KEY, with_row_key, restore_columns, sanitize_text
from quayline.llm.tasks import Columns, annotate, iter_chunks, map_batches
from quayline.llm.words import (
    TokenizedTexts,
    buffers_to_binary_array,
    lengths_to_offsets,
)
from quayline.operators.joins import lookup_join
from quayline.workspace import materialize, scratch_table

# A task clears its cache of emitted windows above this size, which only increases shuffle volume.
MAX_CACHED_WINDOWS = 500_000

# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ANCHOR_COLUMNS = {"word": "int", "anchor": "bigint"}
_SPAN_COLUMNS = {"start": "int", "stop": "int"}
_OCCURRENCE_COLUMNS = {
    **_SPAN_COLUMNS,
    "meeting": "bigint",
    "lead": "int",
    "phrase": "string",
}
_RESULT_COLUMNS = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "repeats": "array<struct<start: int, stop: int>>",
    "kept_text": "string",
}


@dataclass(frozen=True)
class RepeatOptions:
    """A passage is a repeat if it has at least ``min_words`` words and occurs at least twice.

    The other settings affect only performance. Longer anchors have fewer chance matches, but are
    selected more densely. A seed with more than ``crowd`` occurrences is treated as a hot key and
    spread across tasks.
    """

    min_words: int = 35
    anchor_words: int = 10
    crowd: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def reach(self) -> int:
        """Number of words, left and right combined, needed to extend a seed to ``min_words``."""
        return self.min_words - self.anchor_words


def find_repeats(
    documents: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and ``kept_text`` per document.

    Words are compared exactly, ignoring the whitespace between them. ``repeats`` lists the maximal
    zero-based word ranges covered by repeats. Every occurrence counts, including the first, and its
    match may be in the same document or in a duplicate row. ``kept_text`` is the text with only
    those words and their trailing whitespace removed. Null text is treated as empty, and nothing is
    removed from a text shorter than ``min_words``. Texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    return _with_repeats(documents.select("doc_id", "text"), options).select(
        "doc_id", *_RESULT_COLUMNS
    )


def remove_repeats(
    documents: DataFrame, options: RepeatOptions = RepeatOptions()
) -> DataFrame:
    """Remove repeats from each ``text``, and drop documents whose words are all removed.

    Documents without repeats are returned unchanged, even if their text is null or empty.
    """
    is_unchanged = F.col("n_removed") == 0
    retained = _with_repeats(documents, options).where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    return restore_columns(retained.withColumn("text", text), documents)


def _find_seeds(
    df: DataFrame, key_types: ColumnTypes, options: RepeatOptions
) -> DataFrame:
    """Return the ``seeds`` of each document that has any, discarding all other anchors."""
    texts = df.select(*ROW_KEY, sanitize_text().alias("text"))
    output_types = {**key_types, **_ANCHOR_COLUMNS}
    winnowed = map_batches(texts, partial(_list_anchors, options=options), output_types)
    seed = F.struct("word", (F.col("count") > options.crowd).alias("crowded"))
    with scratch_table(winnowed) as anchors:
        seed_counts = anchors.groupBy("anchor").count().where(F.col("count") > 1)
        per_document = lookup_join(anchors, seed_counts, ["anchor"], "inner").groupBy(
            *ROW_KEY
        )
        return materialize(per_document.agg(F.collect_set(seed).alias("seeds")))


def _with_repeats(documents: DataFrame, options: RepeatOptions) -> DataFrame:
    keyed_docs = with_row_key(documents)
    key_types = dict(keyed_docs.select(*ROW_KEY).dtypes)
    seeds = _find_seeds(keyed_docs, key_types, options)

    # Both joins use all columns of ``keyed_docs`` so that they reuse one shuffle of the texts.
    # A sort-merge join also makes the order deterministic, so a retried task emits the same rows.
    seeded = lookup_join(
        keyed_docs, seeds.hint("merge"), ROW_KEY, "inner", match_nulls=True
    )
    extract_contexts = partial(_extract_seed_contexts, options=options)
    occurrences = map_batches(
        seeded.withColumn("text", sanitize_text()),
        extract_contexts,
        {**key_types, **_OCCURRENCE_COLUMNS},
    )
    partitioned = occurrences.repartition("meeting").sortWithinPartitions("meeting")
    matches = map_batches(
        partitioned,
        partial(_extend_seeds, options=options),
        {**key_types, **_SPAN_COLUMNS},
    )
    spans = matches.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct(*_SPAN_COLUMNS)).alias("matches")
    )
    matched = lookup_join(keyed_docs, spans, ROW_KEY, match_nulls=True)
    return annotate(
        matched,
        [sanitize_text(), F.col("matches")],
        _remove_matched_spans,
        _RESULT_COLUMNS,
    )


class _WinnowedTexts:
    """The sliding windows of a chunk of texts and their anchors, stored as starting word indices."""

    def __init__(self, chunk: pa.RecordBatch, options: RepeatOptions) -> None:
        self.chunk = chunk
        self.words = TokenizedTexts(chunk["text"])
        vocabulary, codes = self.words.vocabulary()
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64)
        self._word_hashes = hashes[codes]
        self.windows = self.words.window_starts(options.min_words)
        ngram_starts = np.arange(len(self.words) - options.anchor_words + 1)
        self.anchor_hashes = self.hashes(ngram_starts, options.anchor_words)
        self.picks = _sliding_argmin(self.anchor_hashes, options.reach + 1)[
            self.windows
        ]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words at each index in ``starts``."""
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            ngram_hashes += self._word_hashes[offset:][starts]
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes ^= ngram_hashes >> np.uint64(32)
        return ngram_hashes.view(np.int64)

    def place(self, word_indices: np.ndarray) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return each word's row key and its index within that row."""
        text_indices = self.words.text_of[word_indices]
        doc_ids, text_hashes = (self.chunk[name].take(text_indices) for name in ROW_KEY)
        return doc_ids, text_hashes, word_indices - self.words.bounds[text_indices]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` values, using window doubling."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices


def _run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1)), np.flatnonzero(
        np.diff(values, append=-1)
    )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], options: RepeatOptions
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        texts = _WinnowedTexts(chunk, options)
        anchors = texts.picks[_run_bounds(texts.picks)[0]]
        yield *texts.place(anchors), texts.anchor_hashes[anchors]


def _to_global_word_indices(
    words: TokenizedTexts, lists: pa.Array, field: str
) -> np.ndarray:
    """Convert the per-text word indices in ``field`` of ``lists`` to indices into all ``words``."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().field(field).to_numpy() + np.repeat(words.bounds[:-1], sizes)


def _limit_two_per_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep at most two consecutive rows with the same key.

    Two copies are enough to mark a whole text as repeated, and the matches are joined back to every
    row with that key.
    """
    keys: list[tuple | None] = [None, None]
    for batch in batches:
        keys = [*keys[-2:], *zip(*(batch[name].to_pylist() for name in ROW_KEY))]
        yield batch.filter(
            [len(set(window)) > 1 for window in zip(keys, keys[1:], keys[2:])]
        )


def _extract_seed_contexts(
    batches: Iterator[pa.RecordBatch], options: RepeatOptions
) -> Iterator[Columns]:
    """Yield the ``phrase`` covered by each seed's windows, with ``lead`` words before the seed.

    A row with a null phrase is a span that is already known to be a repeat.
    """
    window_counts: Counter[int] = Counter()
    for chunk in filter(len, _limit_two_per_key(iter_chunks(batches))):
        texts = _WinnowedTexts(chunk, options)
        seeds = _to_global_word_indices(texts.words, chunk["seeds"], "word")
        is_hot = (
            chunk["seeds"].flatten().field("crowded").to_numpy(zero_copy_only=False)
        )

        mask = np.isin(texts.picks, seeds[~is_hot])
        windows = texts.windows[mask]
        anchors = texts.picks[mask]
        run_starts, run_ends = _run_bounds(anchors)
        starts = windows[run_starts]
        stops = windows[run_ends] + options.min_words
        anchors = anchors[run_starts]
        yield _occurrences(texts, starts, stops, texts.anchor_hashes[anchors], anchors)

        mask = np.isin(texts.picks, seeds[is_hot])
        windows = texts.windows[mask]
        anchors = texts.picks[mask]
        hashes = texts.hashes(windows, options.min_words)
        to_compare = _is_first_or_second_occurrence(hashes, window_counts)
        starts = windows[to_compare]
        yield _occurrences(
            texts,
            starts,
            starts + options.min_words,
            hashes[to_compare],
            anchors[to_compare],
        )

        duplicates = windows[~to_compare]
        run_starts, run_ends = _run_bounds(duplicates - np.arange(len(duplicates)))
        yield _known_repeats(
            texts, duplicates[run_starts], duplicates[run_ends] + options.min_words
        )


def _occurrences(
    texts: _WinnowedTexts,
    starts: np.ndarray,
    stops: np.ndarray,
    shuffle_keys: np.ndarray,
    seeds: np.ndarray,
) -> Columns:
    *row_key, local_starts = texts.place(starts)
    phrases = texts.words.phrases(starts, stops)
    return (
        *row_key,
        local_starts,
        local_starts + stops - starts,
        shuffle_keys,
        seeds - starts,
        phrases,
    )


def _known_repeats(
    texts: _WinnowedTexts, starts: np.ndarray, stops: np.ndarray
) -> Columns:
    doc_ids, text_hashes, local_starts = texts.place(starts)
    # These rows need no comparison with others, so spread them across partitions by row key.
    encoded_ids = (str(doc_id).encode() for doc_id in doc_ids.to_pylist())
    shuffle_keys = np.fromiter(map(xxh3_64_intdigest, encoded_ids), np.uint64).view(
        np.int64
    )
    shuffle_keys = shuffle_keys ^ text_hashes.to_numpy()
    nulls = pa.nulls(len(starts))
    return (
        doc_ids,
        text_hashes,
        local_starts,
        local_starts + stops - starts,
        shuffle_keys,
        nulls,
        nulls,
    )


def _is_first_or_second_occurrence(
    hashes: np.ndarray, seen: Counter[int]
) -> np.ndarray:
    if len(seen) > MAX_CACHED_WINDOWS:
        seen.clear()
    ranks = []
    for value in hashes.tolist():
        seen[value] += 1
        ranks.append(seen[value])
    return np.array(ranks) <= 2


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the ``meeting`` shuffle key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        shuffle_keys = batch["meeting"].to_numpy()
        if last_group_start := int(np.searchsorted(shuffle_keys, shuffle_keys[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], options: RepeatOptions
) -> Iterator[Columns]:
    """Yield the span around each seed occurrence covered by matching windows of ``min_words``."""
    for batch in _rebatch_by_group(batches):
        yield batch.filter(batch["phrase"].is_null()).select(
            [*ROW_KEY, *_SPAN_COLUMNS]
        ).columns
        batch = batch.filter(batch["phrase"].is_valid())
        prefix_lengths = batch["lead"].to_numpy()
        left, right = _match_extents(
            TokenizedTexts(batch["phrase"]), prefix_lengths, options
        )
        seeds, matched = batch["start"].to_numpy() + prefix_lengths, np.flatnonzero(
            left >= 0
        )
        starts = seeds - left
        stops = seeds + options.anchor_words + right
        yield *(batch[name].take(matched) for name in ROW_KEY), starts[matched], stops[
            matched
        ]


def _match_extents(
    words: TokenizedTexts, prefix_lengths: np.ndarray, options: RepeatOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of ``min_words`` extend left and right of each seed, or -1 if none."""
    vocabulary, codes = words.vocabulary()
    seeds = words.bounds[:-1] + prefix_lengths
    suffix_lengths = words.counts - prefix_lengths - options.anchor_words

    def refine_classes(classes: np.ndarray, offsets: range) -> list[np.ndarray]:
        """Return the occurrences' equivalence classes, initially and after each additional word."""
        refinements = [classes]
        for offset in offsets:
            next_words = codes.take(seeds + offset, mode="clip")
            refinements.append(
                pd.factorize(refinements[-1] * len(vocabulary) + next_words)[0]
            )
        return refinements

    seed_classes = refine_classes(
        np.zeros(len(seeds), np.int64), range(options.anchor_words)
    )[-1]
    left_classes = refine_classes(seed_classes, range(-1, -options.reach - 1, -1))
    right_classes = refine_classes(
        seed_classes, range(options.anchor_words, options.min_words)
    )

    max_left = np.full(len(seeds), -1)
    max_right = np.full(len(seeds), -1)
    for left in range(options.reach + 1):
        right = options.reach - left
        eligible = np.flatnonzero((prefix_lengths >= left) & (suffix_lengths >= right))
        classes = pd.factorize(
            left_classes[left][eligible] * len(seeds) + right_classes[right][eligible]
        )[0]
        matched = eligible[np.bincount(classes)[classes] > 1]
        max_left[matched] = left
        max_right[matched] = np.maximum(max_right[matched], right)
    return max_left, max_right


def _remove_matched_spans(texts: pa.Array, matches: pa.Array) -> Columns:
    """Merge each text's matches into maximal repeats and remove them from the text."""
    words = TokenizedTexts(texts)
    starts, stops = (
        np.sort(_to_global_word_indices(words, matches, field))
        for field in _SPAN_COLUMNS
    )
    text_indices = words.text_of[starts]
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts, stops, text_indices = (
        starts[is_new_span],
        stops[np.roll(is_new_span, -1)],
        text_indices[is_new_span],
    )

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    spans = [
        pa.array(endpoints - words.bounds[text_indices], pa.int32())
        for endpoints in (starts, stops)
    ]
    repeats = pa.ListArray.from_arrays(
        lengths_to_offsets(sum_per_text(None)),
        pc.make_struct(*spans, field_names=list(_SPAN_COLUMNS)),
    )

    text_ends = words.offsets[1:] - 1
    start_bytes = words.starts[starts]
    stop_bytes = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[text_indices]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for start, stop in zip(start_bytes.tolist(), stop_bytes.tolist()):
        keep_mask[start:stop] = False
    lengths = np.diff(words.offsets) - 1 - sum_per_text(stop_bytes - start_bytes)
    kept_texts = buffers_to_binary_array(
        words.data[keep_mask], lengths_to_offsets(lengths)
    )
    return words.counts, sum_per_text(stops - starts), repeats, kept_texts
