"""DuckDB reference queries for the raw CSV jobs."""

from quayline.queries.common_sql import (
    INVALID_MEASURE_CONDITION,
    FEED_CTE,
    MEASURE_COLUMNS,
    STOCK_COLUMNS,
)
from quayline.schema.feeds import CSV_SOURCES

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_DECLARED_SCHEMA_VALUES = ", ".join(
    f"('{source}', '{name}', '{dtype}')"
    for source, columns in CSV_SOURCES.items()
    for name, dtype in columns.items()
)

LINE_CTES = rf"""
declared (source_name, column_name, kind) AS (VALUES {_DECLARED_SCHEMA_VALUES}),
parsed AS (
    SELECT source_name, file_name, line,
           row_number() OVER (PARTITION BY source_name, file_name ORDER BY line_seq) AS line_number,
           CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
               CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM csv_lines),
headers AS (
    SELECT source_name, file_name, coalesce(fields, []) AS header FROM parsed
    WHERE line_number = 1),
body AS (
    SELECT *, coalesce(len(fields) = len(header), false) AS well_formed
    FROM parsed JOIN headers USING (source_name, file_name) WHERE line_number > 1),
cells AS (
    SELECT *,
           regexp_full_match(cell, '-?[0-9]+(\.0)?')
               AND try_cast(split_part(cell, '.', 1) AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false) AS is_double,
           regexp_full_match(
               cell, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){{2}})?')
               AND cell NOT LIKE '0000%' AND try_cast(cell[:10] AS DATE) IS NOT NULL AS is_moment
    FROM (SELECT source_name, file_name, line_number, place, header[place] AS column_name,
                 list_position(header, header[place]) = place AS is_leftmost,
                 CASE WHEN fields[place] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None')
                      THEN fields[place] END AS cell
          FROM (SELECT *, generate_subscripts(fields, 1) AS place
                FROM body WHERE well_formed AND line != ''))),
bad_cells AS (
    SELECT source_name, file_name, line_number, arg_min(column_name, place) AS column_name,
           arg_min(cell, place) AS bad_value
    FROM cells JOIN declared USING (source_name, column_name)
    WHERE is_leftmost AND cell IS NOT NULL AND NOT CASE kind
        WHEN 'string' THEN true WHEN 'bigint' THEN is_bigint WHEN 'double' THEN is_double
        ELSE is_moment END
    GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN line = '' THEN 'empty' WHEN NOT well_formed THEN 'malformed'
                   WHEN bad_value IS NOT NULL THEN 'bad_value' ELSE 'accepted' END AS reason
    FROM body LEFT JOIN bad_cells USING (source_name, file_name, line_number))"""

_CAST_TEMPLATES = {
    "string": "{}",
    "bigint": "try_cast(split_part({}, '.', 1) AS BIGINT)",
    "double": "try_cast({} AS DOUBLE)",
    "date": "try_cast(left({}, 10) AS DATE)",
    "timestamp_ntz": "try_cast({} AS TIMESTAMP)",
}


def _cell_value_sql(name: str) -> str:
    return f"any_value(cell) FILTER (cells.column_name = '{name}')"


def _typed_lines_sql(source: str, *extra_exprs: str) -> str:
    cast_exprs = [
        f"{_CAST_TEMPLATES[dtype].format(_cell_value_sql(name))} AS {name}"
        for name, dtype in CSV_SOURCES[source].items()
    ]
    return f"""
    SELECT file_name, line_number, {", ".join([*cast_exprs, *extra_exprs])}
    FROM cells JOIN judged USING (source_name, file_name, line_number)
    WHERE source_name = '{source}' AND reason = 'accepted' AND is_leftmost
    GROUP BY file_name, line_number"""


CSV_FEED_INGEST = f"WITH {LINE_CTES} {_typed_lines_sql('feed')}"

CSV_REJECTED_LINES = f"""
WITH {LINE_CTES}
SELECT source_name, file_name, line_number, reason, column_name, bad_value, line
FROM judged WHERE reason IN ('malformed', 'bad_value')
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {LINE_CTES},
header_fields AS (
    SELECT source_name, file_name, generate_subscripts(header, 1) AS place,
           unnest(header) AS column_name
    FROM headers)
SELECT source_name, file_name, place::INT AS column_position, column_name,
       CASE WHEN count(line_number) = 0 THEN 'string'
            WHEN bool_and(cell IS NOT NULL AND is_bigint AND cell NOT LIKE '%.%') THEN 'bigint'
            WHEN bool_and(cell IS NULL OR is_double) THEN 'double'
            WHEN column_name IN ('date', 'po_date', 'promised_delivery_date')
                 AND bool_and(cell IS NULL OR is_moment) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count, count(line_number) - count(cell) AS missing_count
FROM header_fields LEFT JOIN cells USING (source_name, file_name, place, column_name)
GROUP BY source_name, file_name, place, column_name
"""

_STOCK_DEFAULT_EXPRS = ", ".join(
    f"CASE WHEN list_contains(header, '{name}') THEN {name} ELSE 0 END AS {name}"
    for name in STOCK_COLUMNS.split(", ")
)

CSV_INVENTORY_LOAD = f"""
WITH {LINE_CTES},
first_lines AS (
    SELECT warehouse_id, sku_id, {_STOCK_DEFAULT_EXPRS}, file_name, line_number
    FROM ({_typed_lines_sql("inventory", "any_value(header) AS header")})
    QUALIFY row_number() OVER (
        PARTITION BY warehouse_id, sku_id ORDER BY file_name, line_number) = 1)
FROM first_lines
SEMI JOIN stored_warehouse USING (warehouse_id) SEMI JOIN stored_product USING (sku_id)
WHERE {" AND ".join(f"{name} >= 0" for name in STOCK_COLUMNS.split(", "))}
"""

CSV_DEMAND_LOAD = f"""
WITH {LINE_CTES},
screened AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY sku_id, date_text ORDER BY file_name, line_number) > 1
            THEN 'duplicate'
        WHEN date IS NULL OR {INVALID_MEASURE_CONDITION}
            OR (sku_id IN (SELECT sku_id FROM stored_product)) IS NOT TRUE THEN 'rejected'
        END AS fault
    FROM ({_typed_lines_sql("demand", f"{_cell_value_sql('date')} AS date_text")}))
SELECT file_name, line_number, date, sku_id, {MEASURE_COLUMNS},
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) FILTER (fault IS NULL) OVER (PARTITION BY date, sku_id) > 1
                THEN 'key_clash'
            ELSE 'loaded' END AS outcome
FROM screened
"""

CSV_SINK = f"WITH {FEED_CTE} FROM feed"
