"""Find exact duplicate texts with a tree merge of sorted runs of their digests.

Each input partition is a leaf that sorts its digests into runs. In each round, partitions send
their runs to their parent in a binomial tree (here with ``fan_in`` children per round), which
merges them and keeps one entry per text. A merge therefore sees at most ``fan_in`` entries per
text, regardless of duplicate count. The digest space is split into slices, each with its own tree,
so runs stay short and even the final round is distributed. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.text import lower_ascii
from quayline.llm.documents import (
    ROW_KEY,
    deduplicate_by_row_key,
    with_row_key,
    sanitize_text,
)
from quayline.operators.joins import lookup_join
from quayline.workspace import materialize

# Runs are sorted by digest. Digests can collide, so the byte length and SHA-256 must also match.
_DEDUP_KEY = ("digest", "bytes", "sha256")


@dataclass(frozen=True)
class MergeOptions:
    """Options for text normalization, which duplicate to keep, and the shape of the merge trees.

    ``keep`` selects the ``"smallest"`` or ``"largest"`` id. ``run_length`` is the expected maximum
    number of entries per slice; like ``fan_in`` and ``digest`` it never changes the result.
    """

    keep: str = "smallest"
    normalize: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = F.xxhash64
    fan_in: int = 16
    run_length: int = 256

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep must be 'smallest' or 'largest', not {self.keep!r}")
        if self.fan_in < 2 or self.run_length < 1:
            raise ValueError("fan_in must be at least 2, and run_length at least 1")


def find_exact_duplicates(
    documents: DataFrame, options: MergeOptions = MergeOptions()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Exactly one row per group of equal texts is ``kept``, even if several share the selected id.
    A null id is selected only if all ids in the group are null. Null and empty texts form one
    group. The digest covers the full normalized text. Other columns are ignored, and empty input
    produces no rows.
    """
    return _with_groups(documents, options).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, options: MergeOptions = MergeOptions()
) -> DataFrame:
    """Return the document ``find_exact_duplicates`` keeps from each group, with all its columns."""
    grouped = _with_groups(documents, options)
    canonical = grouped.filter(
        F.col("doc_id").eqNullSafe(F.col("keeper.doc_id"))
        & (F.col("text_hash") == F.col("keeper.text_hash"))
    )
    return deduplicate_by_row_key(
        documents, canonical.groupBy(*ROW_KEY).agg(F.count("*").alias("rows"))
    )


def _with_groups(documents: DataFrame, options: MergeOptions) -> DataFrame:
    """Return each row's digests, with its group's canonical row (``keeper``) and ``group_size``."""
    normalized = with_row_key(documents).select(
        *ROW_KEY, options.normalize(sanitize_text()).alias("text")
    )
    # Materialize so that partition ids and row ids stay stable across task retries.
    digests = materialize(
        normalized.select(
            *ROW_KEY,
            options.digest(F.col("text")).alias("digest"),
            F.octet_length("text").alias("bytes"),
            F.unhex(F.sha2("text", 256)).alias("sha256"),
            F.spark_partition_id().alias("node"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    row_count, last_leaf = digests.agg(F.count("*"), F.max("node")).first()
    runs = _leaf_runs(
        digests, max(math.ceil(row_count / options.run_length), 1), options
    )
    leaves_per_node = 1
    while leaves_per_node <= (last_leaf or 0):
        leaves_per_node *= options.fan_in
        runs = _merge_round(runs, leaves_per_node, options)
    # Runs are never empty, but with plain inline Spark would recompute the last merge to check that.
    groups = runs.select(F.inline_outer("run")).select("text.*", "keeper", "group_size")
    return lookup_join(digests, groups, _DEDUP_KEY)


def _leaf_runs(digests: DataFrame, num_slices: int, options: MergeOptions) -> DataFrame:
    """Build one sorted ``run`` per ``slice`` and leaf ``node``, with one entry per text."""
    keep_smallest = options.keep == "smallest"
    null_rank = F.col("doc_id").isNull() == keep_smallest
    candidate = F.struct(null_rank.alias("rank"), *ROW_KEY, "row")
    entries = digests.groupBy("node", *_DEDUP_KEY).agg(
        (F.min if keep_smallest else F.max)(candidate).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    entry = F.struct(F.struct(*_DEDUP_KEY).alias("text"), "keeper", "group_size")
    return entries.groupBy(
        F.pmod("digest", F.lit(num_slices)).alias("slice"), "node"
    ).agg(F.sort_array(F.collect_list(entry)).alias("run"))


def _merge_round(
    runs: DataFrame, leaves_per_node: int, options: MergeOptions
) -> DataFrame:
    """Merge runs into their parent nodes, each of which covers ``leaves_per_node`` leaves."""
    parent = F.col("node") - F.col("node") % leaves_per_node
    # The JVM's sort detects the presorted runs in its input and merges them.
    parent_runs = runs.groupBy("slice", parent.alias("node")).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("merged")
    )
    merged = F.col("merged")
    group_starts = F.col("heads")
    select_canonical = F.array_min if options.keep == "smallest" else F.array_max

    def is_group_start(index: Column) -> Column:
        return ~F.get(merged, index)["text"].eqNullSafe(
            F.get(merged, index - 1)["text"]
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        stop = F.coalesce(F.get(group_starts, group_index + 1), F.size(merged))
        entries = F.slice(merged, start + 1, stop - start)
        size = F.aggregate(
            entries["group_size"], F.lit(0).cast("bigint"), lambda a, b: a + b
        )
        return F.struct(
            F.get(merged, start)["text"].alias("text"),
            select_canonical(entries["keeper"]).alias("keeper"),
            size.alias("group_size"),
        )

    with_starts = parent_runs.withColumn(
        "heads", F.filter(F.sequence(F.lit(0), F.size(merged) - 1), is_group_start)
    )
    return with_starts.select(
        "slice", "node", F.transform(group_starts, merge_group).alias("run")
    )
