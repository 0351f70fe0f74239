"""Schemas of the operational data sources."""

from __future__ import annotations

# Position of a row in its file. "First" and "last" always mean lowest and highest position.
ROW_SEQ = "row_seq"

# The feed is denormalized: each row holds daily demand, inventory, an order and a shipment event.
FEED_COLUMNS = {
    "date": "date",
    "sku_id": "string",
    "product_type": "string",
    "warehouse_id": "string",
    "location": "string",
    "vendor_id": "string",
    "supplier_name": "string",
    "defect_rate": "double",
    "lead_time_days": "bigint",
    "po_id": "string",
    "po_date": "date",
    "promised_delivery_date": "date",
    "inspection_results": "string",
    "manufacturing_costs": "double",
    "actual_receipt_qty": "double",
    "stock_available": "bigint",
    "on_hand_qty": "bigint",
    "in_transit_qty": "bigint",
    "reorder_point": "bigint",
    "safety_stock": "bigint",
    "shipment_id": "string",
    "order_id": "string",
    "origin_lat": "double",
    "origin_lng": "double",
    "destination_lat": "double",
    "destination_lng": "double",
    "status": "string",
    "event_timestamp": "timestamp_ntz",
    "estimated_delivery_date": "date",
    "actual_delivery_date": "date",
    "delay_hours": "double",
    "shipping_carrier": "string",
    "shipping_time_days": "bigint",
    "shipping_cost": "double",
    "price": "double",
    "discount_percent": "double",
    "competitor_price": "double",
    "web_traffic": "bigint",
    "units_sold": "bigint",
    "shipping_carrier_original": "string",
    "shipping_cost_original": "double",
    "production_volumes": "bigint",
    "manufacturing_lead_time": "bigint",
    "supplier_name_original": "string",
    "inspection_results_original": "string",
    "defect_rates_original": "double",
}

# The order register is the source of truth for which purchase orders exist.
REGISTER_COLUMNS = {
    "po_id": "string",
    "sku_id": "string",
    "vendor_id": "string",
    "po_date": "date",
    "po_qty": "double",
    "promised_delivery_date": "date",
}

STOCK_QUANTITIES = (
    "stock_available",
    "on_hand_qty",
    "in_transit_qty",
    "reorder_point",
    "safety_stock",
)
DEMAND_MEASURES = (
    "price",
    "discount_percent",
    "competitor_price",
    "web_traffic",
    "units_sold",
)

ORIGIN = ("origin_lat", "origin_lng")
DESTINATION = ("destination_lat", "destination_lng")

# Default for shipment events with no status.
DEFAULT_STATUS = "pending"


def get_feed_columns(*names: str) -> dict[str, str]:
    """Return a name-to-type mapping for the given feed columns, in argument order."""
    return {name: FEED_COLUMNS[name] for name in names}


# Expected schemas of incoming raw CSV files, keyed by source name.
CSV_SOURCES = {
    "feed": FEED_COLUMNS,
    "inventory": get_feed_columns("warehouse_id", "sku_id", *STOCK_QUANTITIES),
    "demand": get_feed_columns("date", "sku_id", *DEMAND_MEASURES),
}

# Only these columns can be inferred as dates, even if others contain date-like values.
CSV_DATE_COLUMNS = ("date", "po_date", "promised_delivery_date")
