"""The seven store tables: their columns, keys, bounds, allowed values and defaults."""

from __future__ import annotations

from collections.abc import Collection

from quayline.schema.feeds import (
    DEMAND_MEASURES,
    DESTINATION,
    FEED_COLUMNS,
    ORIGIN,
    REGISTER_COLUMNS,
    STOCK_QUANTITIES,
    get_feed_columns,
)
from quayline.schema.rules import (
    ForeignKey,
    Rule,
    TableSpec,
    between,
    not_before,
    not_negative,
    one_of,
    positive,
    required,
)

PRODUCT = TableSpec(
    name="product",
    columns=get_feed_columns("sku_id", "product_type"),
    key=("sku_id",),
    rules=(*required("product_type"),),
)

WAREHOUSE = TableSpec(
    name="warehouse",
    columns=get_feed_columns("warehouse_id", "location"),
    key=("warehouse_id",),
    rules=(*required("location"),),
)

VENDOR = TableSpec(
    name="vendor",
    columns={
        **get_feed_columns(
            "vendor_id", "supplier_name", "defect_rate", "lead_time_days"
        ),
        "quality_score": "double",
    },
    key=("vendor_id",),
    rules=(
        *required("supplier_name"),
        between("defect_rate", 0, 1),
        *not_negative("lead_time_days"),
        between("quality_score", 0, 5),
    ),
)

PURCHASE_ORDER = TableSpec(
    name="purchase_order",
    columns={
        **REGISTER_COLUMNS,
        **get_feed_columns(
            "actual_receipt_qty", "inspection_results", "manufacturing_costs"
        ),
    },
    key=("po_id",),
    rules=(
        *required("sku_id", "vendor_id", "po_date", "po_qty", "promised_delivery_date"),
        positive("po_qty"),
        not_before("promised_delivery_date", "po_date"),
        *not_negative("actual_receipt_qty", "manufacturing_costs"),
        one_of("inspection_results", "pass", "fail", "pending"),
    ),
    foreign_keys=(
        ForeignKey("sku_id", "product", "sku_id"),
        ForeignKey("vendor_id", "vendor", "vendor_id"),
    ),
    filtered_by=("po_date", "promised_delivery_date"),
)

INVENTORY = TableSpec(
    name="inventory",
    columns=get_feed_columns("warehouse_id", "sku_id", *STOCK_QUANTITIES),
    key=("warehouse_id", "sku_id"),
    rules=(
        *required("warehouse_id", "sku_id", *STOCK_QUANTITIES),
        *not_negative(*STOCK_QUANTITIES),
    ),
    foreign_keys=(
        ForeignKey("warehouse_id", "warehouse", "warehouse_id"),
        ForeignKey("sku_id", "product", "sku_id"),
    ),
    defaults=dict.fromkeys(STOCK_QUANTITIES, 0),
)

SHIPMENT = TableSpec(
    name="shipment",
    columns={
        **get_feed_columns("shipment_id", "order_id", *ORIGIN, *DESTINATION, "status"),
        # The event timestamp is truncated to a date in the store.
        "event_timestamp": "date",
        **get_feed_columns(
            "estimated_delivery_date", "actual_delivery_date", "delay_hours"
        ),
        **get_feed_columns("shipping_carrier", "shipping_time_days", "shipping_cost"),
    },
    key=("shipment_id",),
    rules=(
        *required("order_id", "status", "event_timestamp", "shipping_carrier"),
        between("origin_lat", -90, 90),
        between("origin_lng", -180, 180),
        between("destination_lat", -90, 90),
        between("destination_lng", -180, 180),
        one_of("status", "pending", "in_transit", "delivered", "delayed", "cancelled"),
        not_before("actual_delivery_date", "event_timestamp"),
        *not_negative("delay_hours", "shipping_time_days", "shipping_cost"),
    ),
    foreign_keys=(
        ForeignKey("order_id", "purchase_order", "po_id", drop_orphans=True),
    ),
    defaults={"delay_hours": 0},
    filtered_by=("event_timestamp", "status"),
)

DEMAND = TableSpec(
    name="demand",
    columns=get_feed_columns("date", "sku_id", *DEMAND_MEASURES),
    key=("date", "sku_id"),
    rules=(
        *required("date", "sku_id"),
        between("discount_percent", 0, 100),
        *not_negative("price", "competitor_price", "web_traffic", "units_sold"),
    ),
    foreign_keys=(ForeignKey("sku_id", "product", "sku_id"),),
)

# In load order: every table comes after the tables it references.
TABLES = {
    spec.name: spec
    for spec in (
        PRODUCT,
        WAREHOUSE,
        VENDOR,
        PURCHASE_ORDER,
        INVENTORY,
        SHIPMENT,
        DEMAND,
    )
}


def get_tables_with_ancestors(*names: str) -> list[str]:
    """Return the given tables and their transitive dependencies, in load order."""
    required_tables = set(names)
    for spec in reversed(TABLES.values()):
        if spec.name in required_tables:
            required_tables |= spec.parents
    return [name for name in TABLES if name in required_tables]


def group_independent_tables(names: Collection[str]) -> list[list[TableSpec]]:
    """Split the given tables, in load order, into groups of mutually independent tables."""
    groups: list[list[TableSpec]] = []
    for spec in (spec for spec in TABLES.values() if spec.name in names):
        if not groups or any(member.name in spec.parents for member in groups[-1]):
            groups.append([])
        groups[-1].append(spec)
    return groups


def get_feed_rules(*kinds: str) -> list[Rule]:
    """Return the store rules of the given kinds that apply to a feed column of the same name."""
    rules = (rule for spec in TABLES.values() for rule in spec.rules_of(*kinds))
    return list(dict.fromkeys(rule for rule in rules if rule.column in FEED_COLUMNS))


def get_register_rules(*kinds: str) -> list[Rule]:
    """Return the store rules of the given kinds that apply to order register columns."""
    return [
        rule
        for rule in PURCHASE_ORDER.rules_of(*kinds)
        if rule.column in REGISTER_COLUMNS
    ]
