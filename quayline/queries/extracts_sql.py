"""DuckDB reference SQL for the extract and export queries."""

from quayline.queries.common_sql import (
    TABLE_COLUMNS,
    EXTRACT_CTES,
    FEED_CTE,
    SOURCE_CTES,
)

EXTRACT_PRODUCTS = f"WITH {EXTRACT_CTES} FROM product_extract"
EXTRACT_WAREHOUSES = f"WITH {EXTRACT_CTES} FROM warehouse_extract"
EXTRACT_VENDORS = f"WITH {EXTRACT_CTES} FROM vendor_extract"
EXTRACT_PURCHASE_ORDERS = f"WITH {EXTRACT_CTES} FROM purchase_order_extract"
EXTRACT_INVENTORY = f"WITH {EXTRACT_CTES} FROM inventory_extract"
EXTRACT_SHIPMENTS = f"WITH {EXTRACT_CTES} FROM shipment_extract"
EXTRACT_DEMAND = f"WITH {EXTRACT_CTES} FROM demand_extract"

_HEADERS = {
    **TABLE_COLUMNS,
    "purchase_order": "po_id, sku_id, vendor_id, po_date, po_qty, promised_delivery_date,"
    " inspection_results, manufacturing_costs, actual_receipt_qty",
}

EXTRACT_ALL = f"WITH {EXTRACT_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{"products" if table == "product" else table}_data' AS extract_name,
           '{name}' AS column_name, {position} AS column_position,
           count(*) AS row_count, count(*) - count({name}) AS null_count
    FROM {table}_extract"""
    for table, header in _HEADERS.items()
    for position, name in enumerate(header.split(", "), start=1)
)

VENDOR_ORDER_ENRICHMENT = f"""
WITH {SOURCE_CTES},
last_rows AS (FROM feed QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY row_seq DESC) = 1)
SELECT r.row_seq, r.vendor_id, f.supplier_name, r.po_id, r.po_date, r.po_qty,
       r.promised_delivery_date, f.actual_receipt_qty, f.inspection_results, f.defect_rate,
       f.manufacturing_lead_time,
       coalesce(f.lead_time_days, r.promised_delivery_date - r.po_date) AS lead_time_days,
       f.manufacturing_costs, f.production_volumes, f.supplier_name_original,
       f.inspection_results_original, f.defect_rates_original
FROM register r LEFT JOIN last_rows f ON r.po_id IS NOT DISTINCT FROM f.po_id
"""

LOGISTICS_EXTRACT = f"""
WITH {FEED_CTE}
SELECT row_seq, {TABLE_COLUMNS["shipment"]}, shipping_carrier_original, shipping_cost_original, location
FROM feed
"""

PRODUCT_CATALOG = """
SELECT row_number() OVER (ORDER BY sku_id NULLS LAST, product_type NULLS LAST) AS sort_position, *
FROM (SELECT DISTINCT sku_id, product_type FROM supply_feed)
"""

WAREHOUSE_DIRECTORY = """
SELECT row_number() OVER (ORDER BY warehouse_id, location) AS sort_position, *
FROM (SELECT DISTINCT warehouse_id, location FROM supply_feed)
WHERE warehouse_id IS NOT NULL AND location IS NOT NULL
"""

CALENDAR_FEATURES = f"""
WITH {FEED_CTE}
SELECT row_seq, date, sku_id, discount_percent, units_sold, day(date)::INT AS day,
       week(date)::INT AS week, month(date)::INT AS month,
       CASE WHEN discount_percent > 0 THEN 1 ELSE 0 END AS promotions
FROM feed
"""
