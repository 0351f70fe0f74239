"""Replay archived rows through a streaming job, one delivery at a time.

This lets a new job backfill history with the same code that it later runs on live files.
Each delivery is one micro-batch; use ``estimate_delivery_count`` to keep batches small enough.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.concurrency import parallel_map
from quayline.operators.ordering import compute_quantile_boundaries
from quayline.schema.feeds import ROW_SEQ
from quayline.sources.files import Folder
from quayline.sources.raw_files import FILE_KEY, write_landing_files

DELIVERY = "delivery"
DEFAULT_DELIVERY_COUNT = 3

_PENDING_DIR = "waiting"
_ARRIVED_DIR = "arrived"


def estimate_delivery_count(
    source: Folder, batch_bytes: int, min_count: int = DEFAULT_DELIVERY_COUNT
) -> int:
    """Return the number of deliveries needed to keep each at about ``batch_bytes`` or less."""
    return max(min_count, math.ceil(source.size() / batch_bytes))


class LandingZone:
    """A stream's input folder (``path``) and a sibling folder of pending deliveries."""

    def __init__(
        self, spark: SparkSession, folder: str, write_deliveries: Callable[[str], None]
    ) -> None:
        """Write the ``delivery=N`` folders, unless they exist from an interrupted backfill."""
        self._root = Folder(spark, folder)
        arrived_dir = self._root.subfolder(_ARRIVED_DIR)
        arrived_dir.create()
        self.path = arrived_dir.path
        if not self._root.holds(_PENDING_DIR):
            temp_dir = f"draft-{uuid.uuid4().hex}"
            write_deliveries(self._root.subfolder(temp_dir).path)
            self._root.rename(temp_dir, _PENDING_DIR)

    @classmethod
    def of_rows(
        cls, df: DataFrame, folder: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
    ) -> LandingZone:
        """Queue all rows as Parquet deliveries of roughly equal size, in ``row_seq`` order."""
        spark, row_seq = df.sparkSession, F.col(ROW_SEQ)

        def write_deliveries(path: str) -> None:
            # Range filters on row_seq skip most of a sorted table and avoid sorting wide rows.
            boundary_filters = (
                row_seq >= int(bound)
                for bound in compute_quantile_boundaries(df, row_seq, num_deliveries)
            )
            lower_bound_filters = [F.lit(True), *boundary_filters, F.lit(False)]

            def write_delivery(index: int) -> None:
                delivery_df = df.filter(
                    lower_bound_filters[index] & ~lower_bound_filters[index + 1]
                )
                delivery_df.write.parquet(f"{path}/{DELIVERY}={index}")

            parallel_map(spark, write_delivery, range(len(lower_bound_filters) - 1))

        return cls(spark, folder, write_deliveries)

    @classmethod
    def of_files(
        cls,
        archive_df: DataFrame,
        folder: str,
        num_deliveries: int = DEFAULT_DELIVERY_COUNT,
    ) -> LandingZone:
        """Queue all archived CSV lines as files, without splitting a file across deliveries."""
        assigned_df = archive_df.withColumn(
            DELIVERY, F.pmod(F.xxhash64(*FILE_KEY), num_deliveries)
        )
        return cls(
            archive_df.sparkSession,
            folder,
            lambda path: write_landing_files(assigned_df, path, [DELIVERY]),
        )

    def deliver_next(self) -> bool:
        """Move the next delivery into the input folder. Return False if none is pending."""
        pending = self._root.subfolder(_PENDING_DIR).names()
        if pending:
            name = min(
                pending, key=lambda entry: int(entry.removeprefix(f"{DELIVERY}="))
            )
            self._root.rename(f"{_PENDING_DIR}/{name}", f"{_ARRIVED_DIR}/{name}")
        return bool(pending)


def backfill(
    start_query: Callable[[], StreamingQuery], *landing_zones: LandingZone
) -> None:
    """Make one delivery per landing zone, run the query to completion, and repeat until done.

    The query stops after every delivery and resumes from its checkpoint for the next one.
    """

    def deliver() -> int:
        return sum(zone.deliver_next() for zone in landing_zones)

    # Run at least once, even with no pending delivery, to finish an interrupted backfill.
    deliver()
    start_query().awaitTermination()
    while deliver():
        start_query().awaitTermination()
