"""DuckDB reference queries for the standalone data preparation steps."""

from quayline.queries.common_sql import (
    TABLE_COLUMNS,
    EXTRACT_CTES,
    FEED_CTE,
    REGISTER_CTE,
    SOURCE_CTES,
)

PROJECT = f"SELECT row_seq, {TABLE_COLUMNS['inventory']} FROM supply_feed"

PROJECT_EXISTING = f"""
WITH {FEED_CTE} SELECT row_seq, vendor_id, supplier_name, defect_rate, lead_time_days FROM feed
"""

CONFORM_COLUMNS = f"""
WITH {REGISTER_CTE}
SELECT * EXCLUDE (row_seq), NULL::DOUBLE AS actual_receipt_qty,
       NULL::VARCHAR AS inspection_results, NULL::DOUBLE AS manufacturing_costs
FROM register
"""

COLUMN_DEFAULTS = """
SELECT NULL::VARCHAR AS warehouse_id, sku AS sku_id, stock_levels AS stock_available,
       0::BIGINT AS on_hand_qty, 0::BIGINT AS in_transit_qty, 0::BIGINT AS reorder_point,
       0::BIGINT AS safety_stock
FROM sku_sheet
"""

CONSTANT_COLUMN = (
    "SELECT row_seq, vendor_id, 4.5::DOUBLE AS quality_score FROM supply_feed"
)

COPY_COLUMN = (
    f"WITH {REGISTER_CTE} SELECT *, po_qty AS actual_receipt_qty FROM register"
)

AUDIT_TIMESTAMPS = f"""
WITH {REGISTER_CTE}
SELECT *, TIMESTAMP '2021-08-01' AS created_at, TIMESTAMP '2021-08-01' AS updated_at FROM register
"""

DROP_NULLS = f"""
WITH {REGISTER_CTE}
FROM register WHERE po_id IS NOT NULL AND sku_id IS NOT NULL AND vendor_id IS NOT NULL
"""

FILL_NULLS = """
SELECT row_seq, shipment_id, coalesce(status, 'pending') AS status, event_timestamp
FROM supply_feed
"""

BACKFILL_COLUMN = """
SELECT row_seq, po_id, coalesce(lead_time_days, promised_delivery_date - po_date) AS lead_time_days
FROM supply_feed
"""

SORT_ROWS = f"""
WITH {REGISTER_CTE} FROM register ORDER BY vendor_id NULLS LAST, po_date NULLS LAST, row_seq
"""

DISTINCT_ROWS = f"""
WITH {REGISTER_CTE} SELECT min(row_seq) AS row_seq, * EXCLUDE (row_seq) FROM register GROUP BY ALL
"""

DEDUP_KEEP_FIRST = f"""
WITH {REGISTER_CTE} FROM register QUALIFY row_seq = min(row_seq) OVER (PARTITION BY po_id)
"""

DEDUP_KEEP_LAST = f"""
WITH {REGISTER_CTE} FROM register QUALIFY row_seq = max(row_seq) OVER (PARTITION BY po_id)
"""

MARK_DUPLICATES = f"""
WITH {REGISTER_CTE}
SELECT *, row_seq > min(row_seq) OVER (PARTITION BY po_id) AS is_duplicate FROM register
"""

LEFT_JOIN_ENRICH = f"""
WITH {EXTRACT_CTES}
SELECT r.*, f.* EXCLUDE (po_id)
FROM register r LEFT JOIN order_reports f ON r.po_id IS NOT DISTINCT FROM f.po_id
"""

LEFT_JOIN_LATEST = f"""
WITH {SOURCE_CTES},
last_rows AS (FROM feed QUALIFY row_seq = max(row_seq) OVER (PARTITION BY po_id))
SELECT r.*, shipment_id, status, event_timestamp
FROM register r LEFT JOIN last_rows f ON r.po_id IS NOT DISTINCT FROM f.po_id
"""

FK_SEMI_FILTER = f"""
WITH {REGISTER_CTE}
FROM register SEMI JOIN stored_product USING (sku_id) SEMI JOIN stored_vendor USING (vendor_id)
"""

FK_ORPHANS = """
SELECT 'sku_id' AS column_name, count(*) AS orphan_rows
FROM po_register ANTI JOIN stored_product USING (sku_id)
UNION ALL
SELECT 'vendor_id', count(*)
FROM po_register SEMI JOIN stored_product USING (sku_id) ANTI JOIN stored_vendor USING (vendor_id)
"""

TO_DATE_COLUMNS = """
SELECT row_seq, event_timestamp::DATE AS event_timestamp, estimated_delivery_date,
       actual_delivery_date
FROM supply_feed
"""

DAY_OF_MONTH = "SELECT row_seq, date, day(date)::INT AS day FROM supply_feed"

ISO_WEEK = "SELECT row_seq, date, week(date)::INT AS week FROM supply_feed"

MONTH_OF_YEAR = "SELECT row_seq, date, month(date)::INT AS month FROM supply_feed"

PROMOTION_FLAG = f"""
WITH {FEED_CTE}
SELECT row_seq, discount_percent, CASE WHEN discount_percent > 0 THEN 1 ELSE 0 END AS promotions
FROM feed
"""

DAYS_BETWEEN = """
SELECT row_seq,
       floor((epoch_us(estimated_delivery_date::TIMESTAMP) - epoch_us(event_timestamp)) / 864e8)
           ::BIGINT AS days_to_estimate
FROM supply_feed
"""
