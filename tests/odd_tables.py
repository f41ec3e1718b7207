"""Small edge-case input tables with nulls, duplicates, ties and special characters.

All data, including the malformed files, is synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.workbook_builder import build_workbook
from tillroll.schemas import CATALOGUE_HEADERS, CATEGORY_COLUMNS, RECEIPT_HEADERS

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_FILE_FIELDS = {"file_id": _ID, "file_name": _TEXT}
SCHEMAS = {
    "receipt_lines": pa.schema(
        {n: _ID if n == "product_id" else _TEXT for n in RECEIPT_HEADERS}
    ),
    "catalogue": pa.schema(
        {"product_id": _ID, **dict.fromkeys(CATEGORY_COLUMNS, _TEXT)}
    ),
    "receipt_files": pa.schema({**_FILE_FIELDS, "csv_text": _TEXT}),
    "receipt_workbooks": pa.schema({**_FILE_FIELDS, "xlsx_bytes": pa.binary()}),
    "catalogue_files": pa.schema({**_FILE_FIELDS, "csv_text": _TEXT}),
    "stored_recs": pa.schema({"shop_id": _ID, "products": _TEXT}),
    "line_feed": pa.schema(
        {"scan_id": _ID, "shop": _TEXT, "receipt_id": _TEXT, "receipt_time": _TEXT}
        | {"product_id": _ID, "sold_at": _TIME, "sent_at": _TIME}
    ),
}

SHOPS = [
    "Sklep13",
    "Sklep13",
    "Sklep1",
    "Sklep01",
    "sklep1 till 2",
    "Sklep-7 ",
    "Sklep0",
    "Sklep4",
]
SHOPS += ["Depot", "", "Sklep2147483647", "Sklep2147483648", "Sklep\u0663", None]
TIMES = [
    "7:05",
    "07:10",
    "7:59",
    "19:30",
    "23:59",
    "0:00",
    "24:00",
    "7.45",
    ":30",
    " 9:10",
    "",
    None,
]
MONTHS = [
    "2023-12",
    "2024-01",
    "2024-01",
    "2024-02",
    "2024-04",
    "2024-04",
    "2024-13",
    "2024-05\n",
]
MONTHS += ["0000-00", "", None]
# The last two labels sort differently by code point than by UTF-16 code unit.
LABELS = [
    "Lager",
    "LAGER",
    "Lager ",
    "Bułka",
    "Cre\u0300me",
    "Crème",
    'Fruit, "veg"',
    "",
    "a\\b",
]
LABELS += ["two\r\nlines", None, "\uff5e", "\U0001f34e"]
NET_VALUES = [
    "1",
    "-2.5",
    "999999999,99",
    "-0,01",
    "1234567890",
    "1.234",
    " 3",
    "5.",
    "+1",
    "1e2",
]
EDGE_CASE_RECEIPTS = [None, "", " R\n1", '#"R",2']
BAR_CODE = 5901234123457
PRODUCTS = [*range(95, 121), 95, 95, 96, 0, 999, BAR_CODE, None]


def _lines(rng: random.Random, num_receipts: int) -> list[tuple]:
    lines = []
    for index in range(num_receipts):
        edge_case_id = EDGE_CASE_RECEIPTS[index // 10 % len(EDGE_CASE_RECEIPTS)]
        receipt_id = (
            f"R{rng.randrange(2 * num_receipts)}"
            if index % 10 or index > 50
            else edge_case_id
        )
        shop = rng.choice(SHOPS)
        time = rng.choice(TIMES)
        month = rng.choice(MONTHS)
        for _ in range(rng.randint(1, 3)):
            extras = [rng.choice(["0", "1", "", "4,50", None]) for _ in range(3)]
            extras[2] = (
                NET_VALUES[len(lines) % len(NET_VALUES)]
                if extras[2] == "1"
                else extras[2]
            )
            lines += [
                (shop, receipt_id, time, rng.choice(PRODUCTS), *extras, month)
            ] * rng.randint(1, 2)
    rng.shuffle(lines)
    return lines


def _catalogue(rng: random.Random) -> list[tuple]:
    def make_row(product_id: int | None) -> tuple:
        categories = [
            rng.choice([f"{level}a", f"{level}b", f"{level}c", "", None])
            for level in range(3)
        ]
        return (product_id, *categories, rng.choice(LABELS))

    rows = [
        make_row(product_id)
        for product_id in [*range(95, 125), 95, 101, 102, BAR_CODE, None, None]
    ]
    return [*rows, rows[3], rows[3], (125, None, None, None, None)]


def _make_csv_text(
    rng: random.Random, headers: dict[str, str], rows: list[tuple]
) -> str:
    column_order = rng.sample(range(len(headers)), len(headers))
    buffer = io.StringIO()
    newline = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=newline,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    for row in [tuple(headers.values()), *rows]:
        writer.writerow([row[index] for index in column_order])
    bad_lines = [
        "",
        "too,few",
        'stray"quote' + "," * (len(headers) - 1),
        '"unclosed,1',
        "\r",
    ]
    return (
        rng.choice(["", "\ufeff"])
        + buffer.getvalue()
        + newline.join(rng.sample(bad_lines, 3))
    )


def _make_scan_feed(rng: random.Random) -> list[tuple]:
    # These scans span the start of daylight saving time in central Europe.
    start_time = datetime(2025, 3, 30, 1, 30)
    scans = []
    for scan_id in range(400):
        sale_time = start_time + timedelta(
            minutes=5 * rng.randint(0, 24), microseconds=rng.choice([0, 0, 1])
        )
        delay = rng.choice([0, 1, 1, 1, 7200, 7200.000001, 200_000, -3600])
        sold_at = rng.choice([sale_time] * 12 + [None, datetime(2000, 1, 1)])
        receipt_no = rng.randrange(130)
        shop = rng.choice([SHOPS[receipt_no % len(SHOPS)]] * 5 + ["Sklep99"])
        line = (
            shop,
            f"F{receipt_no}" if receipt_no else None,
            rng.choice(TIMES),
            rng.choice(PRODUCTS),
        )
        scans.append((scan_id, *line, sold_at, sale_time + timedelta(seconds=delay)))
    return scans + rng.choices(scans, k=80)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    texts = [_make_csv_text(rng, RECEIPT_HEADERS, _lines(rng, 20)) for _ in range(7)]
    texts += [
        None,
        "",
        ",".join(RECEIPT_HEADERS.values()),
        'Sklep,"broken header\nSklep1,R1',
    ]
    names = ["a", "b", "c", "d", "a", "e f/ż", "a", "b", "g", "h", ""]
    workbooks = [
        build_workbook(
            [list(RECEIPT_HEADERS.values()), *_lines(rng, 40)],
            shared=n != 1,
            notes=n == 2,
        )
        for n in range(4)
    ]
    workbooks += [workbooks[0][:200], None]
    exports = [
        _make_csv_text(rng, CATALOGUE_HEADERS, rng.sample(_catalogue(rng), 12))
        for _ in range(3)
    ]
    return {
        "receipt_lines": _lines(rng, 220),
        "catalogue": _catalogue(rng),
        "receipt_files": [
            (3 * n - 4, name, text) for n, (name, text) in enumerate(zip(names, texts))
        ],
        "receipt_workbooks": [
            (n, "abcade"[n], workbook) for n, workbook in enumerate(workbooks)
        ],
        "catalogue_files": [
            (n, "weekly", text) for n, text in enumerate([*exports, None])
        ],
        "line_feed": _make_scan_feed(rng),
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to a directory as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
