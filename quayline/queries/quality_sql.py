"""DuckDB reference queries for the data quality checks."""

from quayline.queries.common_sql import (
    EXTRACT_CTES,
    VIOLATION_CONDITIONS,
    FEED_CTE,
    FEED_VIOLATION_CONDITIONS,
    PRIMARY_KEYS,
    LOAD_CTES,
    REGISTER_CTE,
    ALLOWED_INSPECTION_RESULTS,
    SHEET_CTE,
    SOURCE_CTES,
    ALLOWED_STATUSES,
    violated_rules_sql,
    union_all_tables,
)
from quayline.schema.feeds import FEED_COLUMNS


def _counts_per_rule_sql(rule_kind: str) -> str:
    return f"WITH {EXTRACT_CTES} " + " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{rule.partition(":")[2]}' AS column_name,
               count(*) AS checked_rows, count(*) FILTER ({condition}) AS violating_rows
        FROM {table}_extract"""
        for table, conditions in VIOLATION_CONDITIONS.items()
        for rule, condition in conditions.items()
        if rule.startswith(rule_kind)
    )


CHECK_REQUIRED_VALUES = _counts_per_rule_sql("required")
CHECK_CROSS_COLUMN = _counts_per_rule_sql("date_order")

CHECK_PRIMARY_KEYS = f"WITH {EXTRACT_CTES} " + union_all_tables("""
    SELECT '{table}' AS table_name, {key_text}, count(*) AS row_count
    FROM (SELECT {key} FROM {table}_extract) WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1""")

CHECK_FOREIGN_KEYS = f"WITH {LOAD_CTES} " + " UNION ALL ".join(
    f"""
    SELECT *, coalesce(missing_id IN (SELECT {PRIMARY_KEYS[parent]} FROM {parent}_extract), false)
                  AS parent_rejected
    FROM (SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
                 count(*) AS row_count
          FROM {table}_extract WHERE {column} IS NOT NULL AND {column} NOT IN (FROM {parent}_ids)
          GROUP BY ALL)"""
    for table, column, parent in (
        ("purchase_order", "sku_id", "product"),
        ("purchase_order", "vendor_id", "vendor"),
        ("inventory", "sku_id", "product"),
        ("inventory", "warehouse_id", "warehouse"),
        ("shipment", "order_id", "purchase_order"),
        ("demand", "sku_id", "product"),
    )
)

_BOUNDS_CONDITIONS = {
    rule: condition
    for rule, condition in FEED_VIOLATION_CONDITIONS.items()
    if rule.startswith("bounds")
}

CHECK_VALUE_BOUNDS = f"""
WITH {SOURCE_CTES}
SELECT 'po_register' AS source_table, row_seq, 'po_qty' AS column_name, po_qty AS bad_value
FROM register WHERE po_qty <= 0""" + "".join(
    f"\nUNION ALL SELECT 'supply_feed', row_seq, '{name}', {name}::DOUBLE FROM feed WHERE {condition}"
    for name, condition in (
        (rule.partition(":")[2], condition)
        for rule, condition in _BOUNDS_CONDITIONS.items()
    )
)

CHECK_ALLOWED_VALUES = f"""
SELECT column_name, bad_value, count(*) AS row_count, min(row_seq) AS first_seq,
       max(row_seq) AS last_seq
FROM (SELECT 'status' AS column_name, status AS bad_value, row_seq FROM supply_feed
      WHERE status NOT IN {ALLOWED_STATUSES}
      UNION ALL
      SELECT 'inspection_results', inspection_results, row_seq FROM supply_feed
      WHERE inspection_results NOT IN {ALLOWED_INSPECTION_RESULTS})
GROUP BY ALL
"""

CHECK_DATE_ORDER = """
SELECT *, start_date - end_date AS days_early
FROM (SELECT 'po_register' AS source_table, row_seq, 'promise_before_order' AS rule_name,
             po_date AS start_date, promised_delivery_date AS end_date
      FROM po_register
      UNION ALL
      SELECT 'supply_feed', row_seq, 'promise_before_order', po_date, promised_delivery_date
      FROM supply_feed
      UNION ALL
      SELECT 'supply_feed', row_seq, 'delivery_before_event', event_timestamp::DATE,
             actual_delivery_date
      FROM supply_feed)
WHERE end_date < start_date
"""


def _violating_rows_sql(source: str, conditions: dict[str, str]) -> str:
    return f"""
    WITH {SOURCE_CTES}
    SELECT row_seq, {violated_rules_sql(conditions)} AS broken_rules FROM {source}
    WHERE broken_rules IS NOT NULL"""


CHECK_NOT_NULL = _violating_rows_sql(
    "register",
    {
        rule: condition
        for rule, condition in VIOLATION_CONDITIONS["purchase_order"].items()
        if rule.startswith("required")
    },
)
CHECK_RANGE = _violating_rows_sql(
    "feed",
    {
        rule: condition
        for rule, condition in _BOUNDS_CONDITIONS.items()
        if not condition.endswith("< 0")
    },
)
CHECK_LOWER_BOUND = _violating_rows_sql(
    "feed",
    {
        rule: condition
        for rule, condition in _BOUNDS_CONDITIONS.items()
        if condition.endswith("< 0")
    },
)

CHECK_PRIMARY_KEY = f"""
WITH {REGISTER_CTE}
SELECT row_seq, 'unique:po_id' AS broken_rules FROM register
QUALIFY count(po_id) OVER (PARTITION BY po_id) > 1
"""

DUPLICATE_COUNT = f"WITH {EXTRACT_CTES} " + union_all_tables("""
    SELECT '{table}' AS table_name, count(*) AS surplus_rows
    FROM (FROM {table}_extract QUALIFY row_number() OVER (PARTITION BY {key}) > 1)""")

DUPLICATE_SAMPLE = f"WITH {EXTRACT_CTES} " + union_all_tables("""
    SELECT '{table}' AS table_name, (row_number() OVER (ORDER BY {order}))::INT AS sample_position,
           {key_text}, row_seq, count(*) OVER () AS surplus_rows
    FROM (FROM {table}_extract QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) > 1)
    QUALIFY sample_position <= 5""")

MARK_REPEATED_ROWS = f"""
WITH {FEED_CTE}
SELECT row_seq, min(row_seq) OVER copies AS first_seq, row_number() OVER copies AS occurrence,
       row_number() OVER copies > 1 AS is_repeat
FROM feed WINDOW copies AS (PARTITION BY {", ".join(FEED_COLUMNS)} ORDER BY row_seq)
"""

KEY_CONFLICTS = """
WITH mentions AS (
    SELECT 'product' AS table_name, sku_id AS entity_id, product_type AS text, row_seq
    FROM supply_feed
    UNION ALL SELECT 'warehouse', warehouse_id, location, row_seq FROM supply_feed
    UNION ALL SELECT 'vendor', vendor_id, supplier_name, row_seq FROM supply_feed),
texts AS (
    SELECT table_name, entity_id, text, count(*) AS n, min(row_seq) AS seen
    FROM mentions WHERE entity_id IS NOT NULL GROUP BY ALL)
SELECT table_name, entity_id, count(*) AS value_count, sum(n)::BIGINT AS row_count,
       first(text ORDER BY seen) AS first_seen_value,
       first(text ORDER BY n DESC, seen) AS usual_value, max(n) AS usual_rows
FROM texts GROUP BY ALL HAVING count(*) > 1
"""

ORDER_RECONCILIATION = """
WITH r AS (
    SELECT *, count(*) OVER (PARTITION BY po_id) AS n FROM po_register WHERE po_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY row_seq) = 1),
f AS (
    SELECT *, count(*) OVER (PARTITION BY po_id) AS n FROM supply_feed WHERE po_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY row_seq DESC) = 1)
SELECT po_id, coalesce(r.n, 0) AS register_rows, coalesce(f.n, 0) AS feed_rows,
       nullif(concat_ws(',',
           CASE WHEN r.po_date != f.po_date THEN 'po_date' END,
           CASE WHEN r.promised_delivery_date != f.promised_delivery_date
                THEN 'promised_delivery_date' END,
           CASE WHEN r.sku_id != f.sku_id THEN 'sku_id' END,
           CASE WHEN r.vendor_id != f.vendor_id THEN 'vendor_id' END), '') AS differing_columns,
       CASE WHEN f.n IS NULL THEN 'register_only' WHEN r.n IS NULL THEN 'feed_only'
            WHEN differing_columns IS NULL THEN 'match' ELSE 'mismatch' END AS outcome
FROM r FULL JOIN f USING (po_id)
"""

SHIPMENT_ORPHANS = """
WITH claims AS (
    SELECT shipment_id, row_seq AS seq, order_id AS claimed,
           EXISTS (FROM po_register r WHERE r.po_id = order_id) AS known
    FROM supply_feed WHERE order_id IS NOT NULL)
SELECT shipment_id, min(seq) AS row_seq, arg_min(claimed, seq) AS order_id,
       count(*) AS event_rows, arg_min(claimed, seq) FILTER (known) AS later_order_id
FROM claims GROUP BY shipment_id HAVING NOT arg_min(known, seq)
"""

FEED_ARRIVAL_DELAYS = """
SELECT days_late, count(*) AS row_count, min(row_seq) AS first_seq
FROM (SELECT row_seq, max(date) OVER (ORDER BY row_seq) - date AS days_late FROM supply_feed)
WHERE days_late IS NOT NULL GROUP BY days_late
"""


def _column_profile_sql(name: str, dtype: str) -> str:
    numeric_expr = name if dtype in ("bigint", "double") else "NULL"
    date_expr = name if dtype in ("date", "timestamp_ntz") else "NULL"
    string_expr = name if dtype == "string" else "NULL"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           min({numeric_expr}::DOUBLE) AS min_number, max({numeric_expr}::DOUBLE) AS max_number,
           min({date_expr}::DATE) AS min_date, max({date_expr}::DATE) AS max_date,
           max(length({string_expr}::VARCHAR)) AS max_length
    FROM feed"""


FEED_PROFILE = f"WITH {FEED_CTE} " + " UNION ALL ".join(
    _column_profile_sql(name, dtype) for name, dtype in FEED_COLUMNS.items()
)

_SMALL = "'abcdefghijklmnopqrstuvwxyz'"
_CAPITAL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_CASE_TRANSLATIONS = {
    **dict.fromkeys(("sku_id", "warehouse_id", "vendor_id"), f"{_SMALL}, {_CAPITAL}"),
    **dict.fromkeys(("po_id", "shipment_id", "order_id"), f"{_SMALL}, {_CAPITAL}"),
    **dict.fromkeys(
        ("product_type", "status", "inspection_results"), f"{_CAPITAL}, {_SMALL}"
    ),
}
_INVALID_VALUE_CONDITIONS = {
    rule.partition(":")[2]: condition
    for rule, condition in FEED_VIOLATION_CONDITIONS.items()
    if "date_order" not in rule
}
_NORMALIZE_TEXT_EXPRS = ", ".join(
    f"translate(trim({name}, ' '), {translate_args}) AS {name}"
    for name, translate_args in _CASE_TRANSLATIONS.items()
)
_SWAP_COORDINATE_EXPRS = ", ".join(
    f"if(NOT (abs({prefix}_lat) <= 90 AND abs({prefix}_lng) <= 180) AND abs({prefix}_lng) <= 90"
    f" AND abs({prefix}_lat) <= 180, {prefix}_{other_axis}, {prefix}_{axis}) AS {prefix}_{axis}"
    for prefix in ("origin", "destination")
    for axis, other_axis in (("lat", "lng"), ("lng", "lat"))
)
_NULLIFY_INVALID_EXPRS = ", ".join(
    f"if({condition}, NULL, {name}) AS {name}"
    for name, condition in _INVALID_VALUE_CONDITIONS.items()
)
_CHANGE_CONDITIONS = {
    name: f"c.{name} IS DISTINCT FROM f.{name}"
    for name in {*_CASE_TRANSLATIONS, *_INVALID_VALUE_CONDITIONS}
}

FEED_CLEANING = f"""
WITH {FEED_CTE},
respelled AS (SELECT * REPLACE ({_NORMALIZE_TEXT_EXPRS}) FROM feed),
repaired AS (
    SELECT * REPLACE ({_SWAP_COORDINATE_EXPRS},
        CASE status WHEN 'in transit' THEN 'in_transit' WHEN 'canceled' THEN 'cancelled'
            ELSE status END AS status,
        if(defect_rate > 1 AND defect_rate <= 100, defect_rate / 100, defect_rate) AS defect_rate)
    FROM respelled),
cleaned AS (SELECT * REPLACE ({_NULLIFY_INVALID_EXPRS}) FROM repaired),
firsts AS (SELECT min(row_seq) AS row_seq, * EXCLUDE (row_seq) FROM cleaned GROUP BY ALL)
SELECT c.*, {violated_rules_sql(_CHANGE_CONDITIONS)} AS changed_columns FROM firsts c JOIN feed f USING (row_seq)
"""

SKU_SHEET_CONFORM = f"""
WITH {SHEET_CTE}
SELECT sku AS sku_id, product_type, NULL::VARCHAR AS warehouse_id, location,
       NULL::VARCHAR AS vendor_id, supplier_name, defect_rates AS defect_rate,
       lead_time AS lead_time_days, inspection_results, stock_levels AS stock_available, price,
       number_of_products_sold AS units_sold,
       nullif(concat_ws(',',
           CASE WHEN defect_rates NOT BETWEEN 0 AND 1 THEN 'defect_rate' END,
           CASE WHEN inspection_results NOT IN {ALLOWED_INSPECTION_RESULTS} THEN 'inspection_results' END,
           CASE WHEN lead_time < 0 THEN 'lead_time_days' END,
           CASE WHEN price < 0 THEN 'price' END,
           CASE WHEN stock_levels < 0 THEN 'stock_available' END,
           CASE WHEN number_of_products_sold < 0 THEN 'units_sold' END), '') AS broken_columns
FROM sheet
"""
