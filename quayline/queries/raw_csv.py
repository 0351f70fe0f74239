"""Raw CSV ingestion jobs and CSV export of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.plans import ingest
from quayline.schema.rules import TableSpec
from quayline.schema.tables import DEMAND, INVENTORY
from quayline.sources import raw_files
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.inputs import FEED, Inputs
from quayline.sources.store import Store
from quayline.workspace import make_unique_path, resolve_output_folder


def _land_raw_files(inputs: Inputs, source: str, folder: str) -> raw_files.RawFiles:
    """Write a source's archived lines to files in a landing folder and read them back."""
    archive = inputs.raw_lines()
    landing_path = make_unique_path(folder, "landing")
    raw_files.write_landing_files(
        archive.filter(archive.source_name == source), landing_path
    )
    return raw_files.read_landing_folder(inputs.spark, landing_path)


def _load_raw_table(
    inputs: Inputs, out_dir: str | None, spec: TableSpec
) -> ingest.RawLoadResult:
    folder = resolve_output_folder(inputs.spark, out_dir)
    store = inputs.copy_store(f"{folder}/store")
    return ingest.load_raw_files(
        store, _land_raw_files(inputs, spec.name, folder), spec
    )


def csv_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw feed files into one typed table, using each file's header, and return it."""
    folder = resolve_output_folder(spark, out_dir)
    files = _land_raw_files(Inputs(spark, data_dir), "feed", folder)
    return ingest.ingest_source(Store(spark, f"{folder}/store"), files, "feed")


def csv_inventory_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite inventory from raw files and return loaded rows with file name and line number."""
    return _load_raw_table(Inputs(spark, data_dir), out_dir, INVENTORY).loaded_lines()


def csv_demand_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite demand from raw files and return the load outcome of every parseable line."""
    return _load_raw_table(Inputs(spark, data_dir), out_dir, DEMAND).line_outcomes()


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return raw lines that fail to parse, so data providers can fix them."""
    lines = ingest.rejected_lines(
        raw_files.from_archive(Inputs(spark, data_dir).raw_lines())
    )
    store = Store(spark, f"{resolve_output_folder(spark, out_dir)}/quarantine")
    return store.replace_table("rejected_lines", lines)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw file to expose schema drift between files."""
    return ingest.infer_schemas(
        raw_files.from_archive(Inputs(spark, data_dir).raw_lines())
    )


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full feed to CSV and read it back. The round trip is lossless."""
    folder = CsvFolder(spark, resolve_output_folder(spark, out_dir))
    folder.overwrite(FEED, Inputs(spark, data_dir).feed())
    return folder.read(FEED)
