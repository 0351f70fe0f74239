"""Parse lines from source CSV files using each file's own header.

Each header is resolved to field indices, which are joined to the file's lines. All remaining work
is done per row with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.frames import ColumnTypes
from quayline.functions import csv_text
from quayline.functions.columns import case_when
from quayline.sources.raw_files import FILE_KEY, RawFiles

# Maps each source name to its declared schema.
Sources = Mapping[str, ColumnTypes]

ERROR_COLUMNS = ["reason", "column_name", "bad_value", "line"]

# Sentinel field index for a column missing from the file's header or its source's schema.
MISSING_INDEX = -1


def get_declared_column_names(sources: Sources) -> Column:
    """Return an array of the column names declared by a file's source."""
    return case_when(
        F.col("source_name"), {name: F.lit(list(sources[name])) for name in sources}
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into filters."""
    return F.explode(F.array(expr))


def parse_line_fields() -> Column:
    """Split ``line`` into unquoted fields, or return null if its quoting is malformed."""
    return _evaluate_once(csv_text.split_fields(F.col("line")))


class _ColumnGroup:
    """Columns of one data type, processed as three arrays: field indices, raw text and parsed values.

    One expression per column would generate more code than the JVM will compile.
    """

    def __init__(self, kind: str, columns: ColumnTypes) -> None:
        self.kind = kind
        self.names = [name for name in columns if columns[name] == kind]
        self.places = f"{kind}_places"
        self.texts = f"{kind}_texts"
        self.values = f"{kind}_values"

    def find_places(self, declared_names: Column) -> Column:
        """Return the index of each column's first occurrence in the header, or ``MISSING_INDEX``."""

        def find_index(name: Column) -> Column:
            index = F.array_position("header", name).cast("int") - 1
            return F.when(F.array_contains(declared_names, name), index).otherwise(
                MISSING_INDEX
            )

        return F.transform(F.lit(self.names), find_index)

    def pick_texts(self) -> Column:
        return F.transform(
            self.places, lambda index: csv_text.null_if_missing(F.get("fields", index))
        )

    def parse_values(self) -> Column:
        return F.transform(self.texts, lambda text: csv_text.parse(text, self.kind))

    def leftmost_fault(self) -> Column:
        """Return the field index (``place``) and ``name`` of the leftmost column that fails to parse."""

        def get_parse_error(name: Column, index: Column) -> Column:
            parse_failed = (
                F.get(self.values, index).isNull()
                & F.get(self.texts, index).isNotNull()
            )
            field_index = F.get(self.places, index)
            return F.when(
                parse_failed, F.struct(field_index.alias("place"), name.alias("name"))
            )

        return F.array_min(F.transform(F.lit(self.names), get_parse_error))

    def column(self, name: str, as_text: bool, default: object) -> Column:
        """Extract a single named column from the group's arrays."""
        index = self.names.index(name)
        value = F.get(self.texts if as_text else self.values, index)
        if default is not None:
            value = F.when(
                F.get(self.places, index) == MISSING_INDEX, default
            ).otherwise(value)
        return value.alias(name)


class LineParser:
    """Parses CSV lines into typed columns, using expressions built once and reused across batches.

    Args:
        sources: Schemas of the sources to parse. Files from other sources are ignored.
        defaults: Values for columns absent from a file. Missing values in present columns stay null.
        as_text: Columns that are validated against their type but returned as the original strings.
    """

    def __init__(
        self,
        sources: Sources,
        defaults: Mapping[str, object] | None = None,
        as_text: Collection[str] = (),
    ) -> None:
        self.sources = sources
        columns = {
            name: dtype for schema in sources.values() for name, dtype in schema.items()
        }
        groups = [
            _ColumnGroup(dtype, columns) for dtype in dict.fromkeys(columns.values())
        ]
        declared_names = get_declared_column_names(sources)

        is_well_formed = F.array_size("fields").eqNullSafe(F.col("width"))
        first_error = F.array_min(
            F.array(*(group.leftmost_fault() for group in groups))
        )
        error_columns = {
            "reason": F.when(F.col("line") == "", None)
            .when(~is_well_formed, "malformed")
            .when(F.col("fault").isNotNull(), "bad_value"),
            "column_name": F.col("fault.name"),
            "bad_value": F.get("fields", F.col("fault.place")),
        }
        self._per_file = {
            group.places: group.find_places(declared_names) for group in groups
        }
        self._per_line = [
            {"fields": parse_line_fields()},
            {group.texts: group.pick_texts() for group in groups},
            {group.values: group.parse_values() for group in groups},
            {"fault": _evaluate_once(F.when(is_well_formed, first_error))},
            error_columns,
        ]
        self._typed_columns = [
            group.column(name, name in as_text, (defaults or {}).get(name))
            for group in groups
            for name in group.names
        ]

    def parse(self, raw_files: RawFiles) -> DataFrame:
        """Parse each line into typed columns, reporting any failure in ``ERROR_COLUMNS``."""
        lines = raw_files.of_sources(self.sources).data_lines(
            width=F.size("header"), **self._per_file
        )
        for step in self._per_line:
            lines = lines.withColumns(step)
        return lines.select(
            *FILE_KEY, "line_number", *self._typed_columns, *ERROR_COLUMNS
        )
