"""Generate a small dataset of edge-case values.

All data is synthetic, and the malformed CSV lines are intentional. Each hot key covers a third of
the rows. The stored tables have unique keys but violate other store constraints.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quayline.frames import ColumnTypes
from quayline.schema.feeds import CSV_SOURCES, FEED_COLUMNS, REGISTER_COLUMNS, ROW_SEQ
from quayline.schema.rules import REQUIRED, TableSpec
from quayline.schema.tables import TABLES
from quayline.sources.inputs import RAW_LINE_COLUMNS
from tests.support import make_arrow_table

EDGE_CASE_STRINGS = (
    *("", " ", "NA", "NULL", "#1", " padded ", "back\\slash", 'say "hi", twice', '"'),
    *("two\nlines", "two\r\nlines", "ends\r", "é", "é", "～", "\U0001f69a"),
)
EDGE_CASE_VALUES = {
    "string": EDGE_CASE_STRINGS,
    "double": (math.nan, -0.0, 0.0, -2.5, 1e-7, 90.0, 100.0, 180.5),
    "bigint": (-1, 0, 10_000),
    "date": (date(2019, 12, 30), date(2020, 2, 29), date(2021, 1, 1)),
    # In America/New_York, the first falls in a DST gap and the second in a DST overlap.
    "timestamp_ntz": (
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 11, 1, 1, 30),
        datetime(2020, 5, 31, 23, 59, 59, 999_999),
    ),
}
EDGE_CASE_CSV_FIELDS = (
    *(
        "",
        "NA",
        '"N/A"',
        "None",
        "nan",
        '""',
        '"a ""b"", c"',
        'stray"quote',
        '"open',
        " 5",
    ),
    *(
        "7.0",
        "7.00",
        "7.5",
        "+7",
        "-0",
        "1e3",
        "1e999",
        "Infinity",
        ".5",
        "5.",
        "0x1F",
        "1d",
    ),
    *("9223372036854775807", "9223372036854775808", "٣", "2020-02-30", "2020-5-1"),
    *("2020-05-01T08:00:00", "2020-05-01 17:00:00", "2020-05-01 24:00:00", "text\r"),
)

ID_SPECS = {
    "sku_id": ("ART", 14),
    "sku": ("ART", 14),
    "warehouse_id": ("DC", 5),
    "vendor_id": ("VN", 9),
    "po_id": ("PO", 160),
    "order_id": ("PO", 170),
    "shipment_id": ("SH", 500),
}
CATEGORICAL_VALUES = {
    "status": (
        "delivered",
        "delivered",
        "pending",
        "in_transit",
        "delayed",
        "cancelled",
    ),
    "inspection_results": ("pass", "fail", "pending"),
}
SITE_COLUMNS = {"warehouse_id": "string", "lat": "double", "lng": "double"}
SHEET_COLUMNS = {
    **dict.fromkeys(("sku", "product_type", "supplier_name", "location"), "string"),
    **dict.fromkeys(("inspection_results", "transportation_modes", "routes"), "string"),
    **dict.fromkeys(("price", "revenue_generated", "shipping_costs"), "double"),
    **dict.fromkeys(("manufacturing_costs", "defect_rates", "costs"), "double"),
    **dict.fromkeys(("number_of_products_sold", "stock_levels", "lead_time"), "bigint"),
}


class _DataGenerator(random.Random):
    def usual(self, name: str, dtype: str) -> object:
        if name in ID_SPECS:
            prefix, cardinality = ID_SPECS[name]
            return f"{prefix}-{1 if self.random() < 1 / 3 else self.randint(1, cardinality)}"
        start = datetime(2020, 5, 15) if "delivery" in name else datetime(2020, 4, 20)
        timestamp = start + timedelta(hours=6 * self.randrange(220))
        return {
            "string": self.choice(
                CATEGORICAL_VALUES.get(name, ("north", "south", "North"))
            ),
            "double": (
                self.randrange(9) / 8
                if "rate" in name
                else self.randrange(1, 13) * 0.35
            ),
            "bigint": self.choice((0, 0, 1, 2, 3, 5, 8, 40)),
            "date": timestamp.date(),
            "timestamp_ntz": timestamp,
        }[dtype]

    def record(
        self, columns: ColumnTypes, required_columns: Sequence[str] = ()
    ) -> dict:
        def generate_value(name: str, dtype: str) -> object:
            rand = self.random()
            if rand < 0.04 and name not in required_columns:
                return None
            return (
                self.choice(EDGE_CASE_VALUES[dtype])
                if rand > 0.95
                else self.usual(name, dtype)
            )

        return {name: generate_value(name, dtype) for name, dtype in columns.items()}

    def with_repeats(self, columns: ColumnTypes, count: int) -> list[dict]:
        records = [self.record(columns) for _ in range(count)]
        records += (
            [records[0]] * (count // 4) + self.sample(records, count // 10) + [{}, {}]
        )
        self.shuffle(records)
        return records

    def source(self, columns: ColumnTypes, count: int) -> list[dict]:
        """Generate out-of-order rows with sparse sequence numbers, some of them negative."""
        records = self.with_repeats(columns, count)
        row_seqs = self.sample(range(-(10**15), 10**15), len(records))
        return [
            {**record, ROW_SEQ: row_seq} for record, row_seq in zip(records, row_seqs)
        ]

    def stored(self, spec: TableSpec, count: int) -> list[dict]:
        required_columns = [rule.column for rule in spec.rules_of(REQUIRED)]
        records = [
            self.record(spec.stored_columns, required_columns) for _ in range(count)
        ]
        if "sku_id" in spec.columns:
            for record in records[::9]:
                record["sku_id"] = "ART-retired"
        return list(
            {tuple(map(record.get, spec.key)): record for record in records}.values()
        )

    def csv_file(self, columns: ColumnTypes) -> list[str]:
        header = self.sample(list(columns), len(columns) - self.randrange(2))
        header += self.choice(([], ["note"], [header[0]]))

        def generate_field(name: str) -> str:
            if self.random() < 0.5 / len(header):
                return self.choice(EDGE_CASE_CSV_FIELDS)
            text = str(self.usual(name, columns.get(name, "string")))
            if name == "date" and self.random() < 0.3:
                text += " 08:00:00"
            return f'"{text}"' if self.random() < 0.02 else text

        lines = [",".join(map(generate_field, header)) for _ in range(40)]
        lines += [
            "",
            lines[0],
            lines[1] + ",",
            lines[2].rpartition(",")[0],
            ",".join(header),
        ]
        self.shuffle(lines)
        return [",".join([f'"{header[0]}"', *header[1:]]), *lines]

    def csv_lines(self) -> list[dict]:
        files = {("unheard of", "a.csv"): ["date,size,", "2020-05-01,1,", "NA,2,"]}
        for source, columns in CSV_SOURCES.items():
            for name in ("a.csv", "B 50%+x=1.csv", "_in/box:é.csv"):
                files[source, name] = self.csv_file(columns)
        files["feed", "bare.csv"] = ["date,sku_id"]
        files["demand", "broken header.csv"] = ['date,"sku_id', "2020-05-01,ART-1"]
        files["demand", "no header.csv"] = ["", "ART-1", "", "1,2", ""]
        # Interleave lines from different files.
        records = [
            dict(
                zip(
                    RAW_LINE_COLUMNS,
                    (line_number * 1_000 + file_index, *file_key, line),
                )
            )
            for file_index, (file_key, lines) in enumerate(files.items())
            for line_number, line in enumerate(lines)
        ]
        self.shuffle(records)
        return records


def write(folder: Path, seed: int = 3, empty: bool = False) -> Path:
    """Write all input tables to ``folder``. If ``empty`` is set, write only their schemas."""
    generator = _DataGenerator(seed)
    seq_column = {ROW_SEQ: "bigint"}
    tables = {
        "supply_feed": (seq_column | FEED_COLUMNS, generator.source(FEED_COLUMNS, 800)),
        "po_register": (
            seq_column | REGISTER_COLUMNS,
            generator.source(REGISTER_COLUMNS, 250),
        ),
        "sku_sheet": (SHEET_COLUMNS, generator.with_repeats(SHEET_COLUMNS, 60)),
        "csv_lines": (RAW_LINE_COLUMNS, generator.csv_lines()),
    }
    for name, spec in TABLES.items():
        count = 600 if spec.parents else 30
        tables[f"stored_{name}"] = spec.stored_columns, generator.stored(spec, count)
    tables["warehouse_sites"] = seq_column | SITE_COLUMNS, generator.source(
        SITE_COLUMNS, 30
    )
    for name, (columns, records) in tables.items():
        pq.write_table(
            make_arrow_table(columns, [] if empty else records),
            folder / f"{name}.parquet",
        )
    return folder
