"""DuckDB reference queries for the load jobs."""

from quayline.queries.common_sql import (
    PRIMARY_KEYS,
    LOAD_CTES,
    STORED_CTES,
    union_all_tables,
    build_load_ctes,
)

LOAD_PRODUCT = f"WITH {LOAD_CTES} FROM product_loaded"
LOAD_WAREHOUSE = f"WITH {LOAD_CTES} FROM warehouse_loaded"
LOAD_VENDOR = f"WITH {LOAD_CTES} FROM vendor_loaded"
LOAD_PURCHASE_ORDER = f"WITH {LOAD_CTES} FROM purchase_order_loaded"
LOAD_INVENTORY = f"WITH {LOAD_CTES} FROM inventory_loaded"
LOAD_SHIPMENT = f"WITH {LOAD_CTES} FROM shipment_loaded"
LOAD_DEMAND = f"WITH {LOAD_CTES} FROM demand_loaded"

_AUDITS = union_all_tables("""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM stored_{table}) AS rows_before,
           (SELECT count(*) FROM {table}_extract) AS rows_read,
           (SELECT count(*) FROM {table}_extract) - (SELECT count(*) FROM {table}_first)
               AS duplicate_rows,
           (SELECT count(*) FROM {table}_first) - count(*) AS orphan_rows,
           count(faults) AS rejected_rows,
           count(*) - count(faults) AS loaded_rows
    FROM {table}_judged""")

LOAD_ALL = f"WITH {LOAD_CTES} {_AUDITS}"

LOAD_AUDIT = f"SELECT * EXCLUDE (rows_before) FROM ({LOAD_ALL})"

LOAD_TABLE = f"""
WITH {build_load_ctes(purchase_order="stored_purchase_order")}
SELECT * EXCLUDE (rows_before) FROM ({_AUDITS}) WHERE table_name = 'shipment'
"""

LOAD_ALL_STRICT = f"""
WITH {build_load_ctes(**{table: f"{table}_judged" for table in PRIMARY_KEYS})},
verdicts AS (SELECT *, sum(rejected_rows) OVER () = 0 AS published FROM ({_AUDITS}))
SELECT table_name, loaded_rows + rejected_rows AS staged_rows, rejected_rows AS violating_rows,
       published, CASE WHEN published THEN loaded_rows ELSE rows_before END AS rows_after
FROM verdicts
"""

LOAD_RESTART = f"""
SELECT table_name,
       CASE WHEN table_name IN ('inventory', 'shipment', 'demand') THEN 2 ELSE 1 END
           AS staged_in_attempt,
       rows_before AS rows_while_stopped, loaded_rows AS rows_after
FROM ({LOAD_ALL})
"""

LOAD_MISSING_EXTRACTS = f"""
WITH {build_load_ctes(product="stored_product")}
SELECT table_name,
       CASE WHEN table_name IN ('vendor', 'purchase_order', 'demand') THEN 'loaded'
            ELSE 'skipped' END AS outcome,
       rows_before,
       CASE WHEN table_name IN ('vendor', 'purchase_order', 'demand') THEN loaded_rows
            WHEN table_name = 'shipment' THEN (
                SELECT count(*) FROM stored_shipment
                ANTI JOIN stored_purchase_order ON order_id = po_id)
            ELSE rows_before END AS rows_after
FROM ({_AUDITS})
"""

REBUILD_STORE = f"WITH {LOAD_CTES} " + union_all_tables("""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           replace('{columns}, created_at, updated_at', ' ', '') AS column_names
    FROM {table}_loaded""")

LOAD_QUARANTINE = f"WITH {LOAD_CTES} " + union_all_tables("""
    SELECT '{table}' AS table_name, row_seq, {key_text},
           split_part(fault, ':', 2) AS column_name, split_part(fault, ':', 1) AS rule_kind
    FROM (SELECT *, unnest(string_split(faults, ',')) AS fault FROM {table}_judged)""")

TABLE_REPLACE = f"""
WITH {STORED_CTES}, {LOAD_CTES},
lost_orders AS (FROM purchase_order SEMI JOIN vendor USING (vendor_id))
SELECT table_name, rows_before,
       CASE table_name
           WHEN 'vendor' THEN loaded_rows
           WHEN 'purchase_order' THEN rows_before - (SELECT count(*) FROM lost_orders)
           WHEN 'shipment' THEN (
               SELECT count(*) FROM shipment ANTI JOIN lost_orders ON order_id = po_id)
           ELSE rows_before END AS rows_after
FROM ({_AUDITS})
"""

_STORED_PARENTS = {
    name: f"stored_{name}" for name in ("product", "warehouse", "purchase_order")
}

TABLE_REFRESH_LOG = f"""
WITH {build_load_ctes(**_STORED_PARENTS)},
counts AS (
    UNPIVOT (FROM ({_AUDITS}) WHERE table_name IN ('inventory', 'shipment'))
    ON rows_read AS "read", duplicate_rows AS duplicate, orphan_rows AS orphan,
       rejected_rows AS rejected, loaded_rows AS loaded INTO NAME entry_kind VALUE row_count),
surplus AS (
    FROM (SELECT 'inventory' AS table_name, row_seq, warehouse_id AS key_1, sku_id AS key_2
          FROM inventory_extract
          UNION ALL SELECT 'shipment', row_seq, shipment_id, NULL FROM shipment_extract)
    QUALIFY row_number() OVER (PARTITION BY table_name, key_1, key_2 ORDER BY row_seq) > 1)
SELECT table_name, 'duplicate_row' AS entry_kind,
       (row_number() OVER (PARTITION BY table_name ORDER BY row_seq))::INT AS entry_number,
       NULL::BIGINT AS row_count, key_1, key_2
FROM surplus QUALIFY entry_number <= 5
UNION ALL SELECT table_name, entry_kind, 0, row_count, NULL, NULL FROM counts
UNION ALL SELECT 'demand', 'skipped', 0, count(*), NULL, NULL FROM stored_demand
"""
