"""Sample a large store for experiments while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from quayline.concurrency import parallel_map
from quayline.operators.joins import filter_allowed_values
from quayline.operators.sampling import stratified_sample
from quayline.operators.shaping import drop_nulls
from quayline.plans.extracts import EXTRACT_NAMES
from quayline.sources.csv_tables import CsvFolder
from quayline.sources.store import Snapshot
from quayline.workspace import materialize


def sample_store(
    snapshot: Snapshot, one_in_n: int = 10, seed: int = 0
) -> dict[str, DataFrame]:
    """Sample products, stratified by type, and filter the other tables to their related rows.

    Related rows are the products' orders, inventory and demand, the orders' shipments, and the
    vendors and warehouses they reference. The sample is deterministic for a given seed.
    """
    candidates_df = drop_nulls(snapshot.read("product"), ["sku_id"])
    products_df = materialize(
        stratified_sample(candidates_df, ["product_type"], "sku_id", one_in_n, seed)
    )

    def read_related(
        table: str, column: str, sample_df: DataFrame, sample_key: str | None = None
    ) -> DataFrame:
        return filter_allowed_values(
            snapshot.read(table), {column: sample_df.select(sample_key or column)}
        )

    orders_df, inventory_df = parallel_map(
        snapshot.store.spark,
        lambda table: materialize(read_related(table, "sku_id", products_df)),
        ["purchase_order", "inventory"],
    )
    return {
        "product": products_df,
        "warehouse": read_related("warehouse", "warehouse_id", inventory_df),
        "vendor": read_related("vendor", "vendor_id", orders_df),
        "purchase_order": orders_df,
        "inventory": inventory_df,
        "shipment": read_related("shipment", "order_id", orders_df, "po_id"),
        "demand": read_related("demand", "sku_id", products_df),
    }


def write_snapshot(
    tables: Mapping[str, DataFrame], folder: CsvFolder
) -> dict[str, DataFrame]:
    """Write each table in full as a CSV extract, and return the tables read back from the files.

    Loading the folder creates a store that contains the sample, with its audit timestamps.
    """

    def write_and_read_back(table: str) -> DataFrame:
        folder.overwrite(EXTRACT_NAMES[table], tables[table])
        return folder.read(EXTRACT_NAMES[table]).select(*tables[table].columns)

    return dict(zip(tables, parallel_map(folder.spark, write_and_read_back, tables)))
