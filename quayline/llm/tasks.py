"""Run NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayline.frames import ColumnTypes, to_ddl
from quayline.sources.files import Folder
from quayline.workspace import resolve_output_folder

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 13

# One Arrow array, NumPy array or list per result column.
Columns = Sequence[Any]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, resolve_output_folder(spark))
        filename = f"{package_dir.name}-modules.zip"
        folder.add_file(filename, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{filename}")
        _shipped_app_ids.add(sc.applicationId)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_bytes``; an oversized row gets its own chunk."""
    for batch in batches:
        row_sizes = np.zeros(batch.num_rows + 1, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_sizes[1:] += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes[1:] += (
                    8 * pc.list_value_length(column).fill_null(0).to_numpy()
                )
        offsets, start = row_sizes.cumsum(), 0
        while start < batch.num_rows:
            max_rows = (
                np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")
                - 1
                - start
            )
            length = int(np.clip(max_rows, 1, CHUNK_ROWS))
            yield batch.slice(start, length)
            start += length


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_types: ColumnTypes,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing the columns in ``output_types``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(to_ddl(output_types))
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_as_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(run, schema)


def annotate(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    output_types: ColumnTypes,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_types`` by running ``func`` as an Arrow UDF.

    ``func`` takes one Arrow array per input and returns columns with one value per row. Only the
    inputs are serialized to Python. An existing column with the same name as an output is replaced.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(to_ddl(output_types))
    arrow_schema = to_arrow_schema(schema)

    def run(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(pa.RecordBatch.from_struct_array, struct_arrays), chunk_bytes
        ):
            yield _as_batch(func(*chunk.columns), arrow_schema).to_struct_array()

    # Marked nondeterministic only so the optimizer won't re-evaluate it for a filter on its output.
    udf = F.arrow_udf(run, schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    temp_col = f"_{uuid.uuid4().hex}"
    annotated = df.withColumn(temp_col, udf(input_struct))
    return annotated.withColumns(
        {name: F.col(temp_col)[name] for name in output_types}
    ).drop(temp_col)
