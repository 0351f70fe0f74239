"""DuckDB reference queries for the store maintenance and inspection jobs."""

from quayline.queries.common_sql import (
    INVALID_MEASURE_CONDITION,
    TABLE_COLUMNS,
    VIOLATION_CONDITIONS,
    FEED_CTE,
    PRIMARY_KEYS,
    LOAD_CTES,
    STOCK_COLUMNS,
    STORED_CTES,
    union_all_tables,
)

_LOAD_TIMESTAMP = "TIMESTAMP '2021-08-01 00:00:00'"

DEMAND_APPEND = f"""
WITH {STORED_CTES}, {FEED_CTE},
first_rows AS (
    FROM feed QUALIFY row_number() OVER (PARTITION BY date, sku_id ORDER BY row_seq) = 1)
FROM demand
UNION ALL
SELECT {TABLE_COLUMNS["demand"]}, {_LOAD_TIMESTAMP}, {_LOAD_TIMESTAMP}
FROM first_rows ANTI JOIN demand USING (date, sku_id) SEMI JOIN product USING (sku_id)
WHERE date IS NOT NULL AND NOT {INVALID_MEASURE_CONDITION}
"""

TABLE_APPEND = f"""
WITH {LOAD_CTES}
FROM stored_product
UNION ALL
SELECT *, {_LOAD_TIMESTAMP}, {_LOAD_TIMESTAMP}
FROM product_loaded n ANTI JOIN stored_product o ON n.sku_id IS NOT DISTINCT FROM o.sku_id
"""

INVENTORY_UPSERT = f"""
WITH readings AS (
    SELECT warehouse_id, sku_id, struct_pack({STOCK_COLUMNS}) AS reported
    FROM supply_feed
    SEMI JOIN stored_warehouse USING (warehouse_id) SEMI JOIN stored_product USING (sku_id)
    WHERE date IS NOT NULL AND {" AND ".join(f"{name} >= 0" for name in STOCK_COLUMNS.split(", "))}
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, sku_id ORDER BY date DESC, row_seq DESC) = 1),
compared AS (
    SELECT *, CASE WHEN held IS NULL THEN 'inserted' WHEN reported IS NULL THEN 'retained'
                   WHEN held = reported THEN 'unchanged' ELSE 'updated' END AS change_kind
    FROM (SELECT *, struct_pack({STOCK_COLUMNS}) AS held FROM stored_inventory)
    FULL JOIN readings USING (warehouse_id, sku_id))
SELECT warehouse_id, sku_id, unnest(coalesce(reported, held)),
       CASE WHEN change_kind = 'inserted' THEN {_LOAD_TIMESTAMP} ELSE created_at END AS created_at,
       CASE WHEN change_kind IN ('inserted', 'updated') THEN {_LOAD_TIMESTAMP} ELSE updated_at END
           AS updated_at,
       change_kind
FROM compared
"""

STORE_MERGE = f"WITH {STORED_CTES}, {LOAD_CTES} " + union_all_tables("""
    SELECT '{table}' AS table_name,
           count(*) FILTER (held IS NULL) AS inserted_rows,
           count(*) FILTER (held IS NOT NULL AND sent IS NOT NULL AND held IS DISTINCT FROM sent)
               AS updated_rows,
           count(*) FILTER (held IS NOT DISTINCT FROM sent) AS unchanged_rows,
           count(*) FILTER (sent IS NULL) AS retained_rows,
           count(*) AS rows_after
    FROM (SELECT any_value(held) AS held, any_value(sent) AS sent
          FROM (SELECT {key}, struct_pack({columns}) AS held FROM {table}
                UNION ALL BY NAME
                SELECT {key}, struct_pack({columns}) AS sent FROM {table}_loaded)
          GROUP BY {key})""")

CASCADE_DELETE = """
WITH product_gone AS (
    SELECT *, 0 AS depth FROM stored_product ANTI JOIN supply_feed USING (sku_id)
    WHERE sku_id IS NOT NULL),
warehouse_gone AS (
    SELECT *, 0 AS depth FROM stored_warehouse ANTI JOIN supply_feed USING (warehouse_id)
    WHERE warehouse_id IS NOT NULL),
vendor_gone AS (
    SELECT *, 0 AS depth FROM stored_vendor ANTI JOIN supply_feed USING (vendor_id)
    WHERE vendor_id IS NOT NULL),
purchase_order_gone AS (
    SELECT *, 1 AS depth FROM stored_purchase_order
    WHERE sku_id IN (SELECT sku_id FROM product_gone)
       OR vendor_id IN (SELECT vendor_id FROM vendor_gone)),
inventory_gone AS (
    SELECT *, 1 AS depth FROM stored_inventory
    WHERE sku_id IN (SELECT sku_id FROM product_gone)
       OR warehouse_id IN (SELECT warehouse_id FROM warehouse_gone)),
shipment_gone AS (
    SELECT *, 2 AS depth FROM stored_shipment
    WHERE order_id IN (SELECT po_id FROM purchase_order_gone)),
demand_gone AS (
    SELECT *, 1 AS depth FROM stored_demand WHERE sku_id IN (SELECT sku_id FROM product_gone))
""" + union_all_tables(
    "SELECT '{table}' AS table_name, {key_text}, depth FROM {table}_gone"
)

SQL_ORDER_TRACE = f"""
WITH {STORED_CTES}
SELECT o.po_id, o.sku_id, product_type, o.vendor_id, supplier_name, po_date, po_qty,
       count(order_id) AS shipments,
       count(*) FILTER (status = 'delivered') AS delivered_shipments,
       max(actual_delivery_date) AS last_delivery_date, sum(shipping_cost) AS shipping_cost
FROM purchase_order o
LEFT JOIN product p ON p.sku_id = o.sku_id
LEFT JOIN vendor v ON v.vendor_id = o.vendor_id
LEFT JOIN shipment ON order_id = o.po_id
GROUP BY ALL
"""

SQL_QUERY = "SELECT status, count(*) AS shipments FROM stored_shipment GROUP BY status"


def _build_violation_counts_sql(table: str) -> str:
    key = PRIMARY_KEYS[table]
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))
    conditions = {
        **VIOLATION_CONDITIONS[table],
        f"unique:{key.replace(', ', '+')}": f"holders > 1 AND {key_not_null}",
    }
    if table == "shipment":
        conditions["reference:order_id"] = "order_id NOT IN (FROM purchase_order_ids)"
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{rule.partition(":")[2]}' AS column_name,
               '{rule.partition(":")[0]}' AS rule_kind, count(*) AS checked_rows,
               count(*) FILTER ({condition}) AS violating_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS holders FROM {table})"""
        for rule, condition in conditions.items()
    )


_STORED_KEY_CTES = ", ".join(
    f"{table}_ids AS (SELECT {PRIMARY_KEYS[table]} FROM {table} WHERE {PRIMARY_KEYS[table]} IS NOT NULL)"
    for table in ("product", "warehouse", "vendor", "purchase_order")
)

STORE_INTEGRITY = f"WITH {STORED_CTES}, {_STORED_KEY_CTES}" + " UNION ALL ".join(
    map(_build_violation_counts_sql, PRIMARY_KEYS)
)

TABLE_ROW_COUNTS = union_all_tables(
    "SELECT '{table}' AS table_name, count(*) AS row_count FROM stored_{table}"
)

TABLES_CREATE = union_all_tables("""
    SELECT '{table}' AS table_name,
           count(*) FILTER ('{table}' IN ('product', 'warehouse', 'vendor')) AS row_count,
           replace('{columns}, created_at, updated_at', ' ', '') AS column_names
    FROM stored_{table}""")

TABLES_RECREATE = f"""
SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_after FROM ({TABLE_ROW_COUNTS})
"""

TABLE_LISTING = union_all_tables("""
    SELECT '{table}' AS table_name,
           '{table} (' || string_agg(
               column_name || ' ' || CASE column_type
                   WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                   ELSE lower(column_type) END,
               ', ') || ')' AS table_definition,
           (SELECT count(*) FROM stored_{table}) AS row_count
    FROM (DESCRIBE stored_{table})""")

_PREVIEW_KEYS = union_all_tables("""
    SELECT '{table}' AS table_name, (row_number() OVER (ORDER BY {key}))::INT AS place, {key_text}
    FROM stored_{table} QUALIFY place <= 5""")

STORE_INSPECTION = f"""
SELECT table_name, coalesce(place, 0) AS preview_position, key_1, key_2, row_count,
       table_definition
FROM ({TABLE_LISTING}) LEFT JOIN ({_PREVIEW_KEYS}) USING (table_name)
"""
