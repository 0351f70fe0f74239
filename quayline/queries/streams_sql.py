"""DuckDB reference queries for each streaming job's output after all input is processed."""

from quayline.queries.common_sql import (
    INVALID_MEASURE_CONDITION,
    TABLE_COLUMNS,
    FEED_CTE,
    FEED_VIOLATION_CONDITIONS,
    STOCK_COLUMNS,
)
from quayline.queries.raw_csv_sql import LINE_CTES

STREAM_CSV_INGEST = f"""
WITH {LINE_CTES},
files AS (
    SELECT source_name, file_name,
           (count(*) FILTER (NOT list_contains(header, column_name)))::INT AS absent_columns
    FROM headers JOIN declared USING (source_name) GROUP BY ALL)
SELECT source_name, file_name, count(reason) AS data_lines,
       count(*) FILTER (reason = 'empty') AS empty_lines,
       count(*) FILTER (reason IN ('malformed', 'bad_value')) AS rejected_lines,
       count(*) FILTER (reason = 'accepted') AS accepted_lines, absent_columns
FROM files LEFT JOIN judged USING (source_name, file_name) GROUP BY ALL
"""

_REQUIRED_COLUMNS = f"date, sku_id, product_type, warehouse_id, location, supplier_name, {STOCK_COLUMNS}"
_VIOLATION_EXPRS = ", ".join(
    f"CASE WHEN {condition} THEN '{column}' END"
    for column, condition in (
        *((name, f"{name} IS NULL") for name in _REQUIRED_COLUMNS.split(", ")),
        ("event_timestamp", "order_id IS NOT NULL AND event_timestamp IS NULL"),
        ("shipping_carrier", "order_id IS NOT NULL AND shipping_carrier IS NULL"),
        *(
            (rule.partition(":")[2], condition)
            for rule, condition in FEED_VIOLATION_CONDITIONS.items()
        ),
    )
)

STREAM_FEED_VALIDATION = f"""
WITH {FEED_CTE}
SELECT row_seq, len(offences) = 0 AS accepted,
       nullif(array_to_string(offences, ','), '') AS broken_columns
FROM (SELECT row_seq, list_sort(list_distinct([{_VIOLATION_EXPRS}])) AS offences FROM feed)
"""

STREAM_DEMAND_LOAD = f"""
WITH {FEED_CTE}
SELECT {TABLE_COLUMNS["demand"]}, row_seq
FROM feed SEMI JOIN stored_product USING (sku_id) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, sku_id ORDER BY row_seq) = 1 AND NOT {INVALID_MEASURE_CONDITION}
"""

STREAM_SHIPMENT_TRACKING = """
SELECT shipment_id, order_id, coalesce(f.status, 'pending') AS status, shipping_carrier,
       estimated_delivery_date, actual_delivery_date,
       min(event_timestamp) OVER reports AS first_event, event_timestamp AS last_event,
       count(*) FILTER (f.status = 'delayed') OVER reports > 0 AS ever_delayed
FROM supply_feed f WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW reports AS (PARTITION BY shipment_id)
QUALIFY row_number() OVER (reports ORDER BY event_timestamp DESC, row_seq DESC) = 1
"""

STREAM_REORDER_ALERTS = """
WITH fresh AS (
    SELECT row_seq, warehouse_id, sku_id, date, stock_available + in_transit_qty AS stock_position,
           reorder_point
    FROM supply_feed
    WHERE warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND date IS NOT NULL
      AND stock_available >= 0 AND in_transit_qty >= 0 AND reorder_point >= 0
    QUALIFY date = max(date) OVER (PARTITION BY warehouse_id, sku_id ORDER BY row_seq))
FROM fresh
QUALIFY stock_position <= reorder_point AND NOT lag(stock_position <= reorder_point, 1, false)
    OVER (PARTITION BY warehouse_id, sku_id ORDER BY row_seq)
"""

STREAM_CARRIER_DELAYS = """
SELECT shipping_carrier, event_timestamp::DATE - days_in AS window_start,
       count(DISTINCT shipment_id) AS shipments,
       count(DISTINCT shipment_id) FILTER (status = 'delayed') AS delayed_shipments,
       delayed_shipments / shipments AS delayed_share
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_in FROM supply_feed)
WHERE shipment_id IS NOT NULL AND shipping_carrier IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY shipping_carrier, window_start
"""

STREAM_ORDER_MATCHING = """
SELECT DISTINCT r.po_id, r.po_date, shipment_id, event_timestamp,
       event_timestamp::DATE - r.po_date AS days_since_order
FROM po_register r JOIN supply_feed f ON f.order_id = r.po_id
WHERE shipment_id IS NOT NULL AND days_since_order BETWEEN 0 AND 45
"""
