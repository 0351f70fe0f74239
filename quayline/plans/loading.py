"""Replace store tables from their extracts in dependency order, audit, and publish atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayline.concurrency import parallel_map
from quayline.frames import frame_from_records, union_labelled
from quayline.operators.integrity import (
    VIOLATED_RULES,
    resolve_audit_time,
    key_as_text,
    explode_violated_rules,
)
from quayline.plans.deletion import stage_deletion
from quayline.plans.extracts import (
    build_extracts,
    get_extract_schema,
    read_extracts,
    write_extracts,
)
from quayline.plans.inspection import count_table_rows
from quayline.plans.journal import LoadJournal, fingerprint
from quayline.plans.staging import (
    REJECTED,
    StagedTable,
    log_duplicate_sample,
    deduplicate_and_validate,
    quarantine_table_name,
    stage_validated_rows,
)
from quayline.schema.feeds import ROW_SEQ
from quayline.schema.rules import TableSpec
from quayline.schema.tables import TABLES, group_independent_tables
from quayline.sources.csv_tables import CsvFolder, read_if_present
from quayline.sources.files import Folder
from quayline.sources.store import Snapshot, Store, StoredTable

log = logging.getLogger(__name__)

AUDIT_COUNTS = (
    "rows_read",
    "duplicate_rows",
    "orphan_rows",
    "rejected_rows",
    "loaded_rows",
)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        strict: Fail the whole load if any row violates a rule, instead of quarantining that row.
        recreate: Drop every table of the store first. The drop is published with the new data.
        cascade: Allow cascading deletes in tables that the load does not replace. Replacing a
            parent deletes all rows that reference it, even if the same keys are reloaded.
        filters: Maps a column to a SQL query over the store that returns its allowed values. Rows
            with other values are dropped as orphans from every loaded table that has the column.
        date_pattern: The format of date strings, if not ISO 8601.
        load_time: The timestamp for the audit columns. Defaults to the current time.
        load_id: Identifies this batch of extracts. A load that is retried with the same ID and
            the same files reuses the tables that it already staged.
        shown_duplicates: How many of each extract's first duplicate rows to log and report. This
            costs one extra pass over each extract that has duplicates.
        may_finish: Called before each table is recorded as finished. Returning false cancels the
            load, for example because its maintenance window has closed.
    """

    strict: bool = False
    recreate: bool = False
    cascade: bool = False
    filters: Mapping[str, str] = field(default_factory=dict)
    date_pattern: str | None = None
    load_time: datetime | None = None
    load_id: str | None = None
    shown_duplicates: int = 0
    may_finish: Callable[[str], bool] | None = None


DEFAULT_OPTIONS = LoadOptions()
SHOW_DUPLICATES_OPTIONS = LoadOptions(shown_duplicates=5)


@dataclass(frozen=True)
class LoadReport:
    """Store snapshots before and after a load, with audit counts for each staged table."""

    before: Snapshot
    after: Snapshot
    staged: Mapping[str, StagedTable]
    published: bool
    duplicates: Mapping[str, Sequence[dict[str, object]]] = field(default_factory=dict)

    def summary(self) -> DataFrame:
        """Return one row per table. ``rows_before`` and ``rows_after`` are counted in the store."""
        records = []
        for name in TABLES:
            staged = self.staged.get(name)
            audit = staged.audit() if staged else {}
            state = ("loaded", staged.attempt) if staged else ("skipped", None)
            records.append(
                (name, self.published, *state, *map(audit.get, AUDIT_COUNTS))
            )
        columns = {
            "table_name": "string",
            "published": "boolean",
            "outcome": "string",
            "staged_in_attempt": "int",
            **dict.fromkeys(AUDIT_COUNTS, "bigint"),
        }
        audit_df = frame_from_records(self.after.store.spark, records, columns)
        counts_df = count_table_rows(rows_before=self.before, rows_after=self.after)
        return audit_df.join(counts_df, "table_name", "left").fillna(
            0, ["rows_before", "rows_after"]
        )

    def entries(self, table: str) -> DataFrame:
        """Return a table's audit counts and first duplicate keys, or its row count if skipped."""
        if table in self.staged:
            audit = self.staged[table].audit()
            kinds = ("read", "duplicate", "orphan", "rejected", "loaded")
            records = [
                (kind, 0, audit[name], None, None)
                for kind, name in zip(kinds, AUDIT_COUNTS)
            ]
        else:
            row_count = (
                self.after.read(table).count() if self.after.has_files(table) else 0
            )
            records = [("skipped", 0, row_count, None, None)]
        for entry_number, row in enumerate(self.duplicates.get(table, ()), start=1):
            key = [
                None if row.get(name) is None else str(row[name])
                for name in TABLES[table].key
            ]
            records.append(("duplicate_row", entry_number, None, *[*key, None][:2]))
        columns = {
            **dict.fromkeys(("table_name", "entry_kind"), "string"),
            "entry_number": "int",
            "row_count": "bigint",
            **dict.fromkeys(("key_1", "key_2"), "string"),
        }
        return frame_from_records(
            self.after.store.spark, [(table, *record) for record in records], columns
        )

    def rejections(self) -> DataFrame:
        """Return one row per rejected row and violated rule, read from the quarantine tables."""

        def read_rejected_keys(table: StagedTable) -> DataFrame:
            quarantine_df = table.quarantine().read(self.after.store.spark)
            return quarantine_df.select(
                ROW_SEQ, *key_as_text(table.spec.key), VIOLATED_RULES
            )

        rejected_by_table = {
            name: read_rejected_keys(table) for name, table in self.staged.items()
        }
        return explode_violated_rules(union_labelled(rejected_by_table, "table_name"))


class LoadValidationError(RuntimeError):
    """A strict load found violations and left the store unchanged. See ``report`` for details."""

    def __init__(self, report: LoadReport) -> None:
        counts = {
            name: table.output.counts[REJECTED] for name, table in report.staged.items()
        }
        super().__init__(f"Load refused; violating rows per table: {counts}")
        self.report = report


class LoadCancelledError(RuntimeError):
    """The load was cancelled before it published anything."""


class CascadeNotAllowedError(RuntimeError):
    """The load would delete rows from dependent tables, but ``cascade`` is disabled."""


def stage_tables(
    snapshot: Snapshot,
    extracts: Mapping[str, DataFrame],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> dict[str, StagedTable]:
    """Deduplicate, validate and write the extracts without publishing them.

    Foreign keys are checked against the staged parent or, if it has no extract, the one in
    ``snapshot``. A strict load also matches rejected parents, so each violation is reported once.
    """
    store = snapshot.store
    load_time = resolve_audit_time(options.load_time)
    journal = None
    if options.load_id:
        settings = (
            options.strict,
            options.recreate,
            dict(options.filters),
            options.date_pattern,
        )
        journal = LoadJournal(
            snapshot, options.load_id, fingerprint(extracts, *settings)
        )
    staged = journal.finished(extracts) if journal else {}

    def stage_table(draft: Snapshot, spec: TableSpec) -> StagedTable:
        extract_df = extracts[spec.name]
        validated_df = deduplicate_and_validate(
            extract_df, spec, draft, options.filters, options.date_pattern
        )
        return stage_validated_rows(store, spec, validated_df, load_time)

    for group in group_independent_tables(extracts.keys() - staged.keys()):
        draft = snapshot.with_tables(
            {
                name: table.loaded(with_rejected=options.strict)
                for name, table in staged.items()
            }
        )
        for table in parallel_map(store.spark, partial(stage_table, draft), group):
            name = table.spec.name
            if options.may_finish and not options.may_finish(name):
                raise LoadCancelledError(f"Stopped before {name} was finished")
            staged[name] = journal.record(table) if journal else table
    return staged


def load_tables(
    store: Store,
    extracts: Mapping[str, DataFrame],
    options: LoadOptions = DEFAULT_OPTIONS,
    alongside: Mapping[str, StoredTable] | None = None,
) -> LoadReport:
    """Replace the tables that have an extract, creating any of the seven that are missing.

    Each extract needs a ``row_seq`` ordering column. Rejected rows go to a quarantine table,
    which is published in the same snapshot, as are any tables in ``alongside``.
    """
    if unknown_tables := extracts.keys() - TABLES.keys():
        raise ValueError(
            f"The store has no table named {', '.join(sorted(unknown_tables))}"
        )
    before = store.current()
    base = (before.without_tables() if options.recreate else before).with_created(
        TABLES.values()
    )
    deletion = stage_deletion(base, cleared=extracts.keys())
    if deletion.counts() and not options.cascade:
        raise CascadeNotAllowedError(
            f"The load would also delete rows: {deletion.counts()}"
        )

    staged = stage_tables(deletion.draft, extracts, options)
    duplicates = {
        name: log_duplicate_sample(extracts[name], table.spec, options.shown_duplicates)
        for name, table in staged.items()
        if options.shown_duplicates and table.audit()["duplicate_rows"]
    }
    if options.strict and any(
        table.output.counts[REJECTED] for table in staged.values()
    ):
        raise LoadValidationError(
            LoadReport(before, store.current(), staged, False, duplicates)
        )

    tables = dict(alongside or {})
    for name, table in staged.items():
        tables |= {
            name: table.loaded(),
            quarantine_table_name(name): table.quarantine(),
        }
    audits = {name: table.audit() for name, table in staged.items()}
    after = deletion.draft.with_tables(tables).publish(
        loaded=audits, deleted=deletion.counts()
    )
    return LoadReport(before, after, staged, True, duplicates)


def load_csv(
    store: Store, table: str, path: str, options: LoadOptions = SHOW_DUPLICATES_OPTIONS
) -> LoadReport:
    """Replace one table from a CSV file or folder with headers. A missing path is a no-op."""
    extract_df = read_if_present(
        Folder(store.spark, path), get_extract_schema(TABLES[table])
    )
    if extract_df is None:
        log.warning("Skipped %s: there is no %s", table, path)
        snapshot = store.current()
        return LoadReport(snapshot, snapshot, {}, published=False)
    return load_tables(store, {table: extract_df}, options)


def load_store(
    spark: SparkSession,
    extract_dir: str,
    store_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load the CSV extracts in a folder, skipping tables that have no extract."""
    extracts = read_extracts(CsvFolder(spark, extract_dir))
    return load_tables(Store(spark, store_dir), extracts, options)


def extract_and_load(
    feed_df: DataFrame,
    register_df: DataFrame,
    extract_dir: str,
    store_dir: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Write the seven extracts from the raw sources and load them into the store."""
    spark = feed_df.sparkSession
    write_extracts(build_extracts(feed_df, register_df), CsvFolder(spark, extract_dir))
    return load_store(spark, extract_dir, store_dir, options)
