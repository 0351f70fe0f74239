"""Validate, parse and load upstream CSV files with varying columns and value formats."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions import csv_text
from quayline.operators.integrity import VIOLATED_RULES, unique_rule
from quayline.operators.shaping import drop_nulls, to_dates
from quayline.plans.loading import LoadOptions, load_tables
from quayline.plans.staging import LOADED, StagedTable
from quayline.schema.feeds import CSV_DATE_COLUMNS, CSV_SOURCES, ROW_SEQ
from quayline.schema.rules import TableSpec
from quayline.sources.line_parser import (
    ERROR_COLUMNS,
    LineParser,
    Sources,
    get_declared_column_names,
    parse_line_fields,
)
from quayline.sources.raw_files import FILE_KEY, RawFiles
from quayline.sources.store import (
    INTERNAL_PREFIX,
    OUTCOME,
    PartitionedOutput,
    Store,
    StoredTable,
)

log = logging.getLogger(__name__)

LINE_KEY = ["file_name", "line_number"]

# Outcomes for lines that produce no row. Parsed lines use their source name as the outcome.
EMPTY_LINE = "empty_line"
MALFORMED_LINE = "unreadable_line"


def raw_table_name(source: str) -> str:
    """Return the name of the table holding a source's typed rows before store rules apply."""
    return f"raw_{source}"


def malformed_table_name(table: str) -> str:
    """Return the name of the internal table holding the malformed raw lines for ``table``."""
    return f"{INTERNAL_PREFIX}unreadable_{table}"


def rejected_lines(raw: RawFiles, sources: Sources = CSV_SOURCES) -> DataFrame:
    """Return lines that are malformed or contain invalid values, with the first invalid value."""
    rejected_df = drop_nulls(LineParser(sources).parse(raw), ["reason"])
    return rejected_df.select("source_name", *LINE_KEY, *ERROR_COLUMNS)


def infer_schemas(
    raw: RawFiles, date_columns: Collection[str] = CSV_DATE_COLUMNS
) -> DataFrame:
    """Infer each file's column types from all of its well-formed lines."""
    cell = F.col("cell")
    column_stats = (
        raw.data_lines(width=F.size("header"))
        .filter(F.col("line") != "")
        .withColumn("fields", parse_line_fields())
        .filter(F.array_size("fields") == F.col("width"))
        .select(*FILE_KEY, F.posexplode("fields").alias("place", "field"))
        .withColumn("cell", csv_text.null_if_missing(F.col("field")))
        .groupBy(*FILE_KEY, "place")
        .agg(
            F.bit_and(csv_text.compatible_type_mask(cell)).alias("fits"),
            F.count(cell).alias("value_count"),
            F.count_if(cell.isNull()).alias("missing_count"),
        )
    )
    columns = raw.headers().select(
        *FILE_KEY, F.posexplode("header").alias("place", "column_name")
    )
    inferred_type = csv_text.inferred_type(
        F.col("fits"), F.col("column_name").isin(*date_columns)
    )
    return columns.join(column_stats, [*FILE_KEY, "place"], "left").select(
        *FILE_KEY,
        (F.col("place") + 1).alias("column_position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        F.zeroifnull("value_count").alias("value_count"),
        F.zeroifnull("missing_count").alias("missing_count"),
    )


@dataclass(frozen=True)
class StagedLines:
    """Staged, unpublished lines, partitioned into typed rows, malformed lines and empty lines."""

    sources: Sources
    headers: DataFrame
    output: PartitionedOutput

    def typed(self, source: str) -> StoredTable:
        """Return a source's accepted rows with their file name and line number."""
        return self.output.table(source, columns=[*LINE_KEY, *self.sources[source]])

    def quarantine(self) -> StoredTable:
        """Return the malformed lines with their raw text and rejection reason."""
        return self.output.table(
            MALFORMED_LINE, columns=["source_name", *LINE_KEY, *ERROR_COLUMNS]
        )

    def ledger(self) -> DataFrame:
        """Return line counts by outcome for each file, including header-only files."""
        outcome = F.col(OUTCOME)
        num_missing_cols = F.size(
            F.array_except(get_declared_column_names(self.sources), "header")
        )
        files = self.headers.select(*FILE_KEY, num_missing_cols.alias("absent_columns"))
        lines = self.output.read(files.sparkSession).select(*FILE_KEY, OUTCOME)
        return (
            files.unionByName(lines, allowMissingColumns=True)
            .groupBy(*FILE_KEY)
            .agg(
                F.count(outcome).alias("data_lines"),
                F.count_if(outcome == EMPTY_LINE).alias("empty_lines"),
                F.count_if(outcome == MALFORMED_LINE).alias("rejected_lines"),
                F.count_if(outcome == F.col("source_name")).alias("accepted_lines"),
                F.max("absent_columns").alias("absent_columns"),
            )
        )


def stage_lines(store: Store, raw: RawFiles, parser: LineParser) -> StagedLines:
    """Parse all of the parser's sources and stage the lines by outcome in a single pass."""
    line = F.col("line")
    is_malformed = F.col("reason").isNotNull()
    outcome = (
        F.when(line == "", EMPTY_LINE)
        .when(is_malformed, MALFORMED_LINE)
        .otherwise(F.col("source_name"))
    )
    df = parser.parse(raw).withColumns(
        {OUTCOME: outcome, "line": F.when(is_malformed, line)}
    )
    output = store.stage_by_outcome(
        "lines", df, [*parser.sources, EMPTY_LINE, MALFORMED_LINE]
    )
    log.info("Read raw lines: %s", output.counts)
    return StagedLines(parser.sources, raw.of_sources(parser.sources).headers(), output)


def ingest_source(store: Store, raw: RawFiles, source: str) -> DataFrame:
    """Overwrite the table ``raw_<source>`` with the source's typed rows, and return them.

    No store rules are applied. Malformed lines are quarantined with their raw text.
    """
    table = raw_table_name(source)
    snapshot = store.current()
    staged = stage_lines(store, raw, LineParser({source: CSV_SOURCES[source]}))
    tables = {
        table: staged.typed(source),
        malformed_table_name(table): staged.quarantine(),
    }
    return snapshot.with_tables(tables).publish(lines=staged.output.counts).read(table)


@dataclass(frozen=True)
class RawLoadResult:
    """The successfully parsed lines and the staged output of a load from raw files."""

    readable: DataFrame
    staged: StagedTable

    def loaded_lines(self) -> DataFrame:
        """Return the loaded rows with their file name and line number."""
        loaded_df = self.staged.output.table(LOADED).read(self.readable.sparkSession)
        return loaded_df.select(*self.staged.spec.columns, f"{ROW_SEQ}.*")

    def line_outcomes(self) -> DataFrame:
        """Return each parsed line and its ``outcome``: duplicate, rejected, key_clash or loaded."""
        spec = self.staged.spec
        is_key_conflict = F.col(VIOLATED_RULES) == unique_rule(spec.key).name
        outcomes_df = self.staged.output.read(self.readable.sparkSession).select(
            f"{ROW_SEQ}.*",
            F.when(is_key_conflict, "key_clash")
            .otherwise(F.col(OUTCOME))
            .alias(OUTCOME),
        )
        lines = to_dates(self.readable, spec.date_columns).join(
            outcomes_df, LINE_KEY, "left"
        )
        return lines.fillna("duplicate", [OUTCOME])


def load_raw_files(
    store: Store, raw: RawFiles, spec: TableSpec, load_time: datetime | None = None
) -> RawLoadResult:
    """Overwrite a store table from the raw files of the source with the same name.

    Files are ordered by name. Keys are deduplicated as raw strings, so two timestamps on the same
    day are not duplicates; they violate uniqueness once truncated to dates, and neither is loaded.
    """
    name = spec.name
    parser = LineParser({name: CSV_SOURCES[name]}, spec.defaults, as_text=spec.key)
    lines = stage_lines(store, raw, parser)
    parsed_df = lines.typed(name).read(store.spark)
    report = load_tables(
        store,
        {name: parsed_df.select(F.struct(*LINE_KEY).alias(ROW_SEQ), *spec.columns)},
        LoadOptions(load_time=load_time),
        alongside={malformed_table_name(name): lines.quarantine()},
    )
    return RawLoadResult(parsed_df, report.staged[name])
