"""Prune scans of historical data to the date ranges relevant to an incoming batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import any_of

# Dates are grouped into a few ranges, split at the largest gaps longer than a week.
MAX_SPANS = 8
MIN_GAP_DAYS = 7


@dataclass(frozen=True)
class DateRanges:
    """Inclusive ranges of epoch days that together cover every date in a column.

    With a single range, one outlier date would make a job scan all the history in between.
    """

    spans: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, date_col: str) -> DateRanges | None:
        """Return the ranges covering a date column, or ``None`` if it has no non-null values.

        Only distinct dates are collected to the driver, so the result size is bounded.
        """
        days = sorted(df.agg(F.collect_set(F.unix_date(date_col))).first()[0])
        if not days:
            return None
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(days)
            if next_day - prev_day > MIN_GAP_DAYS
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1]
        boundaries = sorted(
            [days[0], days[-1], *(day for gap in largest_gaps for day in gap)]
        )
        return cls(list(zip(boundaries[::2], boundaries[1::2])))

    def covers(self, date_col: str, margin_days: int = 0) -> Column:
        """Return a predicate for the ranges, padded on both sides, that supports Parquet pushdown."""

        def to_date(epoch_day: int) -> Column:
            return F.date_from_unix_date(F.lit(epoch_day))

        return any_of(
            F.col(date_col).between(
                to_date(start - margin_days), to_date(end + margin_days)
            )
            for start, end in self.spans
        )
