"""A set of Parquet tables updated atomically using the write-audit-publish pattern.

Jobs stage data in new folders, validate it, and then publish a *snapshot*: a small JSON
manifest that lists each table's folders. Readers use the latest snapshot, so they see all of
a job's changes or none, and a failed or rejected job leaves the store unchanged.
Files are immutable and never deleted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.frames import ColumnTypes, to_ddl, empty_frame
from quayline.functions.columns import aliased, quoted
from quayline.operators.shaping import ColumnMismatchError, nan_to_null
from quayline.schema.rules import TableSpec
from quayline.sources.files import Folder
from quayline.workspace import make_unique_path

OUTCOME = "outcome"

# Tables with this prefix (quarantine tables, streaming state) are hidden from listings.
INTERNAL_PREFIX = "_"


def _format_snapshot_filename(number: int) -> str:
    return f"{number:012d}.json"


class PublishConflictError(RuntimeError):
    """Another job published first, so the changes are based on a stale snapshot."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the Parquet folders that hold its data.

    If the folders hold partial aggregates, ``totals`` maps each aggregated column to the SQL
    expression that merges it on read. The remaining columns form the grouping key.
    """

    columns: ColumnTypes
    folders: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, prefilter: Column | None = None) -> DataFrame:
        """Read the declared columns by name, or infer the schema if none are declared.

        Converting NaN to null blocks predicate pushdown on floating-point columns. ``prefilter``
        runs before the conversion to allow data skipping, so it treats NaN as the largest value.
        """
        if not self.folders:
            return empty_frame(spark, self.columns)
        reader = spark.read.schema(to_ddl(self.columns)) if self.columns else spark.read
        df = reader.parquet(*self.folders)
        if self.totals:
            group_keys = [
                quoted(name) for name in self.columns if name not in self.totals
            ]
            agg_exprs = aliased(
                {name: F.expr(expr) for name, expr in self.totals.items()}
            )
            df = (
                df.groupBy(*group_keys)
                .agg(*agg_exprs)
                .select(*map(quoted, self.columns))
            )
        return nan_to_null(df if prefilter is None else df.filter(prefilter))


@dataclass(frozen=True)
class PartitionedOutput:
    """The output of a single write partitioned by ``outcome``, with its observed counts."""

    folder: str
    columns: ColumnTypes
    counts: Mapping[str, int]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all partitions, including the ``outcome`` column."""
        return spark.read.schema(to_ddl({**self.columns, OUTCOME: "string"})).parquet(
            self.folder
        )

    def table(
        self, *outcomes: str, columns: Iterable[str] | None = None
    ) -> StoredTable:
        """Return a table over the given outcome partitions, for use in a snapshot."""
        return StoredTable(
            {name: self.columns[name] for name in columns or self.columns},
            [
                f"{self.folder}/{OUTCOME}={name}"
                for name in outcomes
                if self.counts[name]
            ],
        )


@dataclass(frozen=True)
class Snapshot:
    """A consistent version of a store. The ``with_`` methods return a draft to ``publish``.

    Attributes:
        progress: The last committed batch ID for each stream.
        report: Metadata from the job that published this snapshot, such as load audit results.
    """

    store: Store
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    report: Mapping[str, Any] = field(default_factory=dict)

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding internal tables."""
        return sorted(
            name for name in self.tables if not name.startswith(INTERNAL_PREFIX)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        if name not in self.tables:
            raise FileNotFoundError(f"{self.store.root} holds no table named {name}")
        return self.tables[name].read(self.store.spark)

    def has_files(self, name: str) -> bool:
        """Return False if the table is missing or known to be empty, so callers can skip it."""
        return name in self.tables and bool(self.tables[name].folders)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run SQL, with optional ``:name`` parameters, over temp views named after the tables.

        The views are registered in an isolated session with the caller's configuration, so the
        statement cannot read or replace views that belong to the caller or to another store.
        """
        session = self.store.spark.newSession()
        for name, value in (
            self.store.spark.conf.getAll.items() - session.conf.getAll.items()
        ):
            session.conf.set(name, value)
        for name, table in self.tables.items():
            table.read(session).createTempView(quoted(name))
        return session.sql(statement, args=parameters)

    def with_tables(self, tables: Mapping[str, StoredTable]) -> Snapshot:
        """Add the tables, replacing any of the same name."""
        return replace(self, tables={**self.tables, **tables})

    def with_appended(self, additions: Mapping[str, StoredTable]) -> Snapshot:
        """Append folders to tables without rewriting existing data."""
        updated_tables = {}
        for name, addition in additions.items():
            table = self.tables.get(name, StoredTable(addition.columns))
            if table.columns != addition.columns:
                raise ColumnMismatchError(
                    f"The rows added to {name} must have {to_ddl(table.columns)}"
                )
            updated_tables[name] = replace(
                addition, folders=[*table.folders, *addition.folders]
            )
        return self.with_tables(updated_tables)

    def with_created(self, specs: Iterable[TableSpec]) -> Snapshot:
        """Create an empty table for each spec, unless the table already exists."""
        empty_tables = {spec.name: StoredTable(spec.stored_columns) for spec in specs}
        return replace(self, tables={**empty_tables, **self.tables})

    def with_progress(self, stream_name: str, batch_id: int) -> Snapshot:
        """Record that this snapshot includes the stream's given batch."""
        return replace(self, progress={**self.progress, stream_name: batch_id})

    def without_tables(self) -> Snapshot:
        """Drop all tables in this store."""
        return replace(self, tables={})

    def publish(self, **report: Any) -> Snapshot:
        """Commit this draft, or raise ``PublishConflictError`` if its base snapshot is stale."""
        published = replace(self, number=self.number + 1, report=report)
        manifest = {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "progress": self.progress,
            "report": report,
        }
        try:
            self.store.releases.add_json(
                _format_snapshot_filename(published.number), manifest
            )
        except FileExistsError as error:
            raise PublishConflictError(
                f"{self.store.root} is past release {self.number}"
            ) from error
        return published


class Store:
    """A table store under one root folder, which need not exist until the first publish."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.releases = self.folder.subfolder("releases")
        self.root = self.folder.path

    def exists(self) -> bool:
        """Return whether any snapshot has been published."""
        return self.releases.holds(_format_snapshot_filename(1))

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty one for a new store."""

        def is_unpublished(number: int) -> bool:
            return not self.releases.holds(_format_snapshot_filename(number))

        # Numbers are contiguous; exponential search avoids listing a long-running stream's manifests.
        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )
        return self.release(latest) if latest else Snapshot(self)

    def release(self, number: int) -> Snapshot:
        """Load the snapshot with the given number. Numbering starts at 1."""
        manifest = self.releases.read_json(_format_snapshot_filename(number))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, number, tables, manifest["progress"], manifest["report"])

    def attach(self, tables: Mapping[str, StoredTable]) -> Snapshot:
        """Publish external Parquet data as tables in this store, without copying it."""
        resolved_tables = {
            name: replace(
                table, folders=[Folder(self.spark, path).path for path in table.folders]
            )
            for name, table in tables.items()
        }
        return (
            self.current().with_tables(resolved_tables).publish(attached=list(tables))
        )

    def _new_folder(self, name: str) -> str:
        return make_unique_path(f"{self.root}/data", name.lstrip(INTERNAL_PREFIX))

    def stage(self, name: str, df: DataFrame) -> StoredTable:
        """Write ``df`` to a new folder, invisible to readers until a snapshot references it."""
        folder = self._new_folder(name)
        df.write.parquet(folder)
        return StoredTable(dict(df.dtypes), [folder])

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish a table with no validation rules, such as a report, and read it back."""
        staged = self.stage(name, df)
        return self.current().with_tables({name: staged}).publish().read(name)

    def stage_by_outcome(
        self,
        name: str,
        df: DataFrame,
        outcomes: Iterable[str],
        sort_by: Sequence[str] = (),
        **metrics: Column,
    ) -> PartitionedOutput:
        """Stage ``df`` partitioned by its ``outcome`` column, and count the rows per outcome.

        This produces a table, its quarantine and its audit counts in a single pass. ``metrics``
        are extra integer aggregates to observe during the write. Files are sorted by ``sort_by``
        so that later reads can skip data using Parquet min/max statistics.
        """
        folder = self._new_folder(name)
        observation = Observation()
        counts = {
            outcome: F.count_if(F.col(OUTCOME) == outcome) for outcome in outcomes
        }
        observed_df = df.observe(observation, *aliased(counts | metrics))
        sorted_df = observed_df.sortWithinPartitions(OUTCOME, *map(quoted, sort_by))
        sorted_df.write.partitionBy(OUTCOME).parquet(folder)
        columns = {column: dtype for column, dtype in df.dtypes if column != OUTCOME}
        return PartitionedOutput(
            folder, columns, {key: n or 0 for key, n in observation.get.items()}
        )

    def unused_folders(self) -> list[str]:
        """List data folders that the latest snapshot does not reference, as cleanup candidates.

        Older snapshots, and jobs that are running or waiting to resume, may still use them.
        """
        data = self.folder.subfolder("data")
        referenced_paths = {
            folder.partition(f"/{OUTCOME}=")[0]
            for table in self.current().tables.values()
            for folder in table.folders
        }
        return [
            path
            for name in data.names()
            if (path := f"{data.path}/{name}") not in referenced_paths
        ]
