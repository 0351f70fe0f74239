"""Filter URLs by allow and block rules, without shuffling the pages or joining them to the rules."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.concurrency import run_concurrently
from quayline.functions.text import lower_ascii
from quayline.llm.bloom_cascade import BloomCascade
from quayline.llm.documents import sanitize_text
from quayline.workspace import checkpoint, materialize

ALLOW, BLOCK = "allow", "block"

# Keeps the two Bloom cascades serialized with every task under 16 MB.
RULES_PER_PASS = 1_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def with_verdict(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and its ``verdict``.

    Each row of ``rules`` has a ``verdict``, a ``host`` and a ``path`` that is empty or starts with
    a slash. It matches URLs on that host or its subdomains that have that path prefix. The longest
    rule wins, with ties going to the longer host. A rule with conflicting verdicts blocks, a null
    path is treated as empty, and a rule without a host or verdict is ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. That includes URLs that
    are null or lack ``://``, whose host and path are empty. Long URLs and duplicate pages get no
    special handling, and empty input gives empty output. Existing columns are preserved unless an
    output column has the same name.

    Every URL is expanded to its candidate rule keys. The keys of all pages form the universe of a
    Bloom cascade that tests membership in the rule set, and a second cascade over the rule keys
    identifies the block rules. More than ``rules_per_pass`` rules are applied in multiple passes,
    with the pages materialized to the shared directory in between. ``pages`` is read more than
    once, so it must be deterministic.
    """
    rule_keys = checkpoint(_rule_keys(rules))
    rule_count, shapes = rule_keys.agg(F.count("*"), F.collect_set("shape")).first()
    match_col = f"_{uuid.uuid4().hex}"
    annotated = pages.withColumns(
        {
            "host": host_of(F.col("url")),
            "path": path_of(F.col("url")),
            match_col: F.lit(None),
        }
    )
    num_passes = max(math.ceil(rule_count / rules_per_pass), 1)
    for pass_index in range(num_passes):
        annotated = materialize(annotated) if pass_index else annotated
        pass_rules = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        match = _best_match(annotated, pass_rules, _candidate_keys(shapes))
        annotated = annotated.withColumn(match_col, F.greatest(match_col, match))
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return annotated.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def keep_allowed(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the pages that ``with_verdict`` allows, with only their original columns."""
    annotated = with_verdict(
        pages.select("url", F.struct("*").alias("page")), rules, default
    )
    return annotated.filter(F.col("verdict") == ALLOW).select("page.*")


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Deduplicate rules into ``key``, ``blocks`` and ``shape`` (host label count, path length)."""
    host = lower_ascii(F.col("host"))
    path = sanitize_text("path")
    verdict = F.col("verdict")
    key = F.concat(host, path)
    is_valid = (
        verdict.isin(ALLOW, BLOCK) & ~host.contains("/") & path.rlike(r"\A(/|\z)")
    )
    error = F.raise_error(
        F.concat_ws(" ", F.lit("Malformed URL rule:"), verdict, host, path)
    )
    shape = F.struct(
        F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("length")
    )
    return (
        rules.filter((F.col("host") != "") & verdict.isNotNull())
        .groupBy(key.alias("key"), shape.alias("shape"))
        .agg(F.max(F.when(is_valid, verdict == BLOCK).otherwise(error)).alias("blocks"))
    )


def _candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's lookup keys: its host suffix and path prefix, truncated to each rule shape."""
    host, path = F.col("host"), F.col("path")
    shapes_sql = ", ".join(
        f"array({labels}, {length})" for labels, length in sorted(shapes)
    )
    rule_shapes = F.expr(f"array({shapes_sql})").cast("array<array<int>>")
    return F.transform(
        F.filter(rule_shapes, lambda shape: shape[1] <= F.length(path)),
        lambda shape: F.concat(
            F.call_function("substring_index", host, F.lit("."), -shape[0]),
            F.left(path, shape[1]),
        ),
    )


def _best_match(pages: DataFrame, rule_keys: DataFrame, candidates: Column) -> Column:
    universe = pages.select(F.explode(candidates).alias("key"))
    rule_cascade, block_cascade = run_concurrently(
        pages.sparkSession,
        lambda: BloomCascade.build(rule_keys, universe),
        lambda: BloomCascade.build(rule_keys.filter("blocks"), rule_keys),
    )

    def to_sortable_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            F.when(block_cascade.contains(key), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict"),
        )

    return F.array_max(
        F.transform(F.filter(candidates, rule_cascade.contains), to_sortable_match)
    )
