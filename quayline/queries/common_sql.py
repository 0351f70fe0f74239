"""Common table expressions shared by the DuckDB statements in the ``*_sql`` modules.

The statements deliberately reimplement each rule instead of reusing the library's definitions,
so that comparing the two catches a bug in either.
"""

STOCK_COLUMNS = (
    "stock_available, on_hand_qty, in_transit_qty, reorder_point, safety_stock"
)
MEASURE_COLUMNS = "price, discount_percent, competitor_price, web_traffic, units_sold"
COORDINATE_COLUMNS = "origin_lat, origin_lng, destination_lat, destination_lng"
ALLOWED_STATUSES = "('pending', 'in_transit', 'delivered', 'delayed', 'cancelled')"
ALLOWED_INSPECTION_RESULTS = "('pass', 'fail', 'pending')"

PRIMARY_KEYS = {
    "product": "sku_id",
    "warehouse": "warehouse_id",
    "vendor": "vendor_id",
    "purchase_order": "po_id",
    "inventory": "warehouse_id, sku_id",
    "shipment": "shipment_id",
    "demand": "date, sku_id",
}

TABLE_COLUMNS = {
    "product": "sku_id, product_type",
    "warehouse": "warehouse_id, location",
    "vendor": "vendor_id, supplier_name, defect_rate, lead_time_days, quality_score",
    "purchase_order": "po_id, sku_id, vendor_id, po_date, po_qty, promised_delivery_date,"
    " actual_receipt_qty, inspection_results, manufacturing_costs",
    "inventory": f"warehouse_id, sku_id, {STOCK_COLUMNS}",
    "shipment": f"shipment_id, order_id, {COORDINATE_COLUMNS}, status, event_timestamp,"
    " estimated_delivery_date, actual_delivery_date, delay_hours, shipping_carrier,"
    " shipping_time_days, shipping_cost",
    "demand": f"date, sku_id, {MEASURE_COLUMNS}",
}


def union_all_tables(template: str) -> str:
    """Union a query template over the seven tables, substituting ``{table}``, ``{key}``, etc."""

    def render_query(table: str) -> str:
        first_key, _, second_key = PRIMARY_KEYS[table].partition(", ")
        return template.format(
            table=table,
            key=PRIMARY_KEYS[table],
            columns=TABLE_COLUMNS[table],
            order="row_seq, feed_seq" if table == "purchase_order" else "row_seq",
            key_text=f"{first_key}::VARCHAR AS key_1, {second_key or 'NULL'}::VARCHAR AS key_2",
        )

    return "\nUNION ALL ".join(f"({render_query(table)})" for table in PRIMARY_KEYS)


def _nan_to_null_sql(table: str, columns: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in columns.split(", ")
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


_FEED_DOUBLE_COLUMNS = (
    f"defect_rate, manufacturing_costs, actual_receipt_qty, {COORDINATE_COLUMNS}, delay_hours,"
    " shipping_cost, price, discount_percent, competitor_price, shipping_cost_original,"
    " defect_rates_original"
)
_SHEET_DOUBLE_COLUMNS = (
    "price, revenue_generated, shipping_costs, manufacturing_costs, defect_rates, costs"
)

FEED_CTE = f"feed AS ({_nan_to_null_sql('supply_feed', _FEED_DOUBLE_COLUMNS)})"
REGISTER_CTE = f"register AS ({_nan_to_null_sql('po_register', 'po_qty')})"
SOURCE_CTES = f"{FEED_CTE}, {REGISTER_CTE}"
SHEET_CTE = f"sheet AS ({_nan_to_null_sql('sku_sheet', _SHEET_DOUBLE_COLUMNS)})"

STORED_CTES = f"""
product AS (FROM stored_product),
warehouse AS (FROM stored_warehouse),
vendor AS ({_nan_to_null_sql("stored_vendor", "defect_rate, quality_score")}),
purchase_order AS (
    {_nan_to_null_sql("stored_purchase_order", "po_qty, actual_receipt_qty, manufacturing_costs")}),
inventory AS (FROM stored_inventory),
shipment AS ({_nan_to_null_sql("stored_shipment", f"{COORDINATE_COLUMNS}, delay_hours, shipping_cost")}),
demand AS ({_nan_to_null_sql("stored_demand", "price, discount_percent, competitor_price")})"""

EXTRACT_CTES = f"""{SOURCE_CTES},
product_extract AS (SELECT min(row_seq) AS row_seq, sku_id, product_type FROM feed GROUP BY ALL),
warehouse_extract AS (
    SELECT min(row_seq) AS row_seq, warehouse_id, location FROM feed GROUP BY ALL),
vendor_extract AS (
    SELECT min(row_seq) AS row_seq, vendor_id, supplier_name, defect_rate, lead_time_days,
           4.5::DOUBLE AS quality_score
    FROM feed GROUP BY ALL),
order_reports AS (
    SELECT min(row_seq) AS feed_seq, po_id, inspection_results, manufacturing_costs
    FROM feed GROUP BY ALL),
purchase_order_extract AS (
    SELECT row_seq, feed_seq, r.po_id, sku_id, vendor_id, po_date, po_qty, promised_delivery_date,
           inspection_results, manufacturing_costs, po_qty AS actual_receipt_qty
    FROM register r LEFT JOIN order_reports f ON r.po_id IS NOT DISTINCT FROM f.po_id),
inventory_extract AS (
    SELECT min(row_seq) AS row_seq, {TABLE_COLUMNS["inventory"]} FROM feed GROUP BY ALL),
shipment_extract AS (
    SELECT * REPLACE (coalesce(status, 'pending') AS status)
    FROM (SELECT row_seq, {TABLE_COLUMNS["shipment"]} FROM feed WHERE order_id IS NOT NULL)),
demand_extract AS (SELECT min(row_seq) AS row_seq, {TABLE_COLUMNS["demand"]} FROM feed GROUP BY ALL)"""


def _null_conditions(columns: str) -> dict[str, str]:
    return {f"required:{name}": f"{name} IS NULL" for name in columns.split(", ")}


def _negative_conditions(columns: str) -> dict[str, str]:
    return {f"bounds:{name}": f"{name} < 0" for name in columns.split(", ")}


# For each table, the condition under which a row violates each rule.
VIOLATION_CONDITIONS = {
    "product": _null_conditions("product_type"),
    "warehouse": _null_conditions("location"),
    "vendor": {
        **_null_conditions("supplier_name"),
        **_negative_conditions("lead_time_days"),
        "bounds:defect_rate": "defect_rate NOT BETWEEN 0 AND 1",
        "bounds:quality_score": "quality_score NOT BETWEEN 0 AND 5",
    },
    "purchase_order": {
        **_null_conditions(
            "sku_id, vendor_id, po_date, po_qty, promised_delivery_date"
        ),
        **_negative_conditions("actual_receipt_qty, manufacturing_costs"),
        "bounds:po_qty": "po_qty <= 0",
        "allowed:inspection_results": f"inspection_results NOT IN {ALLOWED_INSPECTION_RESULTS}",
        "date_order:promised_delivery_date": "promised_delivery_date < po_date",
        "reference:sku_id": "sku_id IS NOT NULL AND sku_id NOT IN (FROM product_ids)",
        "reference:vendor_id": "vendor_id IS NOT NULL AND vendor_id NOT IN (FROM vendor_ids)",
    },
    "inventory": {
        **_null_conditions(TABLE_COLUMNS["inventory"]),
        **_negative_conditions(STOCK_COLUMNS),
        "reference:sku_id": "sku_id IS NOT NULL AND sku_id NOT IN (FROM product_ids)",
        "reference:warehouse_id": "warehouse_id IS NOT NULL"
        " AND warehouse_id NOT IN (FROM warehouse_ids)",
    },
    "shipment": {
        **_null_conditions("order_id, status, event_timestamp, shipping_carrier"),
        **_negative_conditions("delay_hours, shipping_time_days, shipping_cost"),
        "bounds:origin_lat": "abs(origin_lat) > 90",
        "bounds:origin_lng": "abs(origin_lng) > 180",
        "bounds:destination_lat": "abs(destination_lat) > 90",
        "bounds:destination_lng": "abs(destination_lng) > 180",
        "allowed:status": f"status NOT IN {ALLOWED_STATUSES}",
        "date_order:actual_delivery_date": "actual_delivery_date < event_timestamp::DATE",
    },
    "demand": {
        **_null_conditions("date, sku_id"),
        **_negative_conditions("price, competitor_price, web_traffic, units_sold"),
        "bounds:discount_percent": "discount_percent NOT BETWEEN 0 AND 100",
        "reference:sku_id": "sku_id IS NOT NULL AND sku_id NOT IN (FROM product_ids)",
    },
}

# Value constraints that also apply to the feed column of the same name.
FEED_VIOLATION_CONDITIONS = {
    rule: condition
    for conditions in VIOLATION_CONDITIONS.values()
    for rule, condition in conditions.items()
    if rule.startswith(("bounds", "allowed", "date_order"))
    and not rule.endswith(("po_qty", "quality_score"))
}

INVALID_MEASURE_CONDITION = (
    f"coalesce(least({MEASURE_COLUMNS}) < 0 OR discount_percent > 100, false)"
)


def violated_rules_sql(conditions: dict[str, str]) -> str:
    """Build a SQL expression that concatenates the sorted violated rule names, or null if none."""
    case_exprs = ", ".join(
        f"CASE WHEN {conditions[rule]} THEN '{rule}' END" for rule in sorted(conditions)
    )
    return f"nullif(concat_ws(',', {case_exprs}), '')"


def build_load_ctes(**parents: str) -> str:
    """Build the ``<table>_judged`` and ``<table>_loaded`` CTEs for all tables.

    Foreign keys are checked against the loaded parent, or its override relation in ``parents``.
    """
    ctes = [EXTRACT_CTES]
    for table, key in PRIMARY_KEYS.items():
        order_by = "row_seq, feed_seq" if table == "purchase_order" else "row_seq"
        staged_sql = f"FROM {table}_first"
        if table == "shipment":
            staged_sql = f"""SELECT * REPLACE (event_timestamp::DATE AS event_timestamp) {staged_sql}
                WHERE order_id IN (FROM purchase_order_ids)"""
        ctes.append(
            f"""
{table}_first AS (
    FROM {table}_extract QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1),
{table}_judged AS (SELECT *, {violated_rules_sql(VIOLATION_CONDITIONS[table])} AS faults FROM ({staged_sql})),
{table}_loaded AS (SELECT {TABLE_COLUMNS[table]} FROM {table}_judged WHERE faults IS NULL)"""
        )
        if "," not in key:
            parent = parents.get(table, f"{table}_loaded")
            ctes.append(
                f"\n{table}_ids AS (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
            )
    return ",".join(ctes)


LOAD_CTES = build_load_ctes()
