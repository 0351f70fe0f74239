"""Deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import named, quoted
from quayline.operators.joins import lookup_join
from quayline.operators.ordering import BLOCK, with_running_aggregates, running_sum
from quayline.operators.shaping import project

# Hashes are uniformly distributed, so their leading bits split a stratum into evenly sized blocks.
BLOCK_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, sampling_interval: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``ceil(n / sampling_interval)`` of each stratum's ``n`` rows.

    Rows are ranked by a seeded hash of their unique ``key``, so the sample is independent of
    row order and partitioning.
    """
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), named(key))
    hashed_df = df.withColumns(
        {"_draw": key_hash, BLOCK: F.shiftright(key_hash, 64 - BLOCK_BITS)}
    )
    ranked_df = with_running_aggregates(
        hashed_df, strata, ["_draw", key], _ahead=running_sum(F.lit(1))
    )
    sizes_df = df.groupBy(*map(quoted, strata)).agg(F.count("*").alias("_size"))
    joined_df = lookup_join(ranked_df, sizes_df, strata, match_nulls=True)
    return project(
        joined_df.filter(F.col("_ahead") * sampling_interval < F.col("_size")),
        df.columns,
    )
