"""Tests for workbook decoding. The corrupt workbooks are synthetic."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from tests.support import make_df, normalize_rows, collect_rows
from tests.workbook_builder import RawCell, number, build_workbook
from tillroll import schemas
from tillroll.jobs.ingest import ingest_csv_folder, ingest_workbooks
from tillroll.sources import xlsx
from tillroll.sources.deliveries import read_csv_folder, read_workbook_folder
from tillroll.sources.workbooks import (
    infer_column_types,
    decode_sheets,
    build_typed_table,
)

ERROR = RawCell('t="e"><v>#N/A</v>')
HEADER = [
    "Paragon godzina",
    "Kasa",
    "Produkt ID",
    "Sklep",
    "Wartość netto sprzedaży z paragonu",
]
ROWS = [
    HEADER,
    [0.2951, 1, number("101.0"), "Sklep1 ", number("4.50")],
    [],
    ["07:10", None, "0102", "", "4,50"],
    [None, 2],
    ["", ERROR, RawCell(">")],
    [number("0"), None, 101.5, 13, number("-1E-5")],
    [None, None, None, None, None, "beyond the header"],
]


def make_deliveries_df(spark, *contents, names="abcdefgh"):
    rows = [(index, names[index], content) for index, content in enumerate(contents)]
    return make_df(spark, rows, schemas.WORKBOOK_DELIVERIES_SCHEMA)


@pytest.mark.parametrize("layout", [{}, {"shared": False}, {"notes": True}], ids=str)
def test_parses_rows_into_typed_receipt_lines(spark, tmp_path, layout):
    result = ingest_workbooks(
        make_deliveries_df(spark, build_workbook(ROWS, **layout)), str(tmp_path)
    )
    columns = (
        "row_no",
        "receipt_time",
        "product_id",
        "shop",
        "net_value",
        "receipt_id",
    )
    assert collect_rows(result.accepted, *columns) == [
        (2, "7:05", 101, "Sklep1 ", "4.5", None),
        (4, "07:10", 102, None, "4,50", None),
        (5, None, None, None, None, None),
        (7, "0:00", None, "13", "-0.00001", None),
        (8, None, None, None, None, None),
    ]


def test_unreadable_workbooks_are_quarantined_and_yield_no_rows(spark, tmp_path):
    valid_workbook = build_workbook([["Sklep"], ["Sklep1"]])
    partially_corrupt = build_workbook(
        [["Sklep"], ["Sklep2"], [RawCell('t="s"><v>99</v>')]]
    )
    contents = [
        valid_workbook,
        None,
        valid_workbook[:-40],
        partially_corrupt,
        build_workbook([["Sklep"]]),
        valid_workbook,
    ]
    result = ingest_workbooks(
        make_deliveries_df(spark, *contents, names="aabcde"), str(tmp_path)
    )
    assert collect_rows(result.accepted, "file_id", "shop") == [(5, "Sklep1")]
    assert collect_rows(result.quarantined, "file_name") == [("a",), ("b",), ("c",)]


def test_column_types_are_inferred_from_all_cells_of_all_workbooks(spark):
    long_sheet = [
        ["Kasa", "Kasa", None, "Empty"],
        *[[1, 2.0, 3]] * (xlsx.ROWS_PER_RUN + 1),
    ]
    workbooks = [
        build_workbook(ROWS),
        build_workbook(long_sheet),
        build_workbook([["Empty", "Share"]]),
        build_workbook([["Share"], [0.5]]),
    ]
    assert collect_rows(
        infer_column_types(decode_sheets(make_deliveries_df(spark, *workbooks, None)))
    ) == normalize_rows(
        [
            ("Paragon godzina", 1, 1, 1, 1, "string"),
            ("Kasa", 2, 2 + 2 * (xlsx.ROWS_PER_RUN + 1), 0, 0, "bigint"),
            ("Produkt ID", 1, 1, 1, 1, "string"),
            ("Sklep", 1, 1, 0, 1, "string"),
            ("Wartość netto sprzedaży z paragonu", 1, 0, 2, 1, "string"),
            ("Empty", 2, 0, 0, 0, "string"),
            ("Share", 2, 0, 1, 0, "double"),
        ]
    )


def test_merges_sheets_into_one_table_with_inferred_schema(spark):
    workbooks = [
        build_workbook([["Till", "Net. value"], [1, 2], [2.0, 2.5]]),
        build_workbook([["Note"], [7], ["x"]]),
    ]
    typed_df = build_typed_table(
        decode_sheets(make_deliveries_df(spark, *workbooks, None))
    )
    assert typed_df.dtypes[2:] == [
        ("Net. value", "double"),
        ("Note", "string"),
        ("Till", "bigint"),
    ]
    assert collect_rows(typed_df) == [
        (0, 2, 2.0, None, 1),
        (0, 3, 2.5, None, 2),
        (1, 2, None, "7", None),
        (1, 3, None, "x", None),
    ]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (number("123456789012345678"), ("123456789012345678", True)),
        (number("5.901234123457E12"), ("5901234123457", True)),
        (number("4.5999999999999996"), ("4.6", True)),
        (number("-0.0"), ("0", True)),
        (RawCell('t="str"><f>A1</f><v>from a formula</v>'), ("from a formula", False)),
        (RawCell('t="b"><v>1</v>'), ("TRUE", False)),
        (
            RawCell(
                't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></is>'
            ),
            ("rich", False),
        ),
        ("a_x000D_b_x005F_x000D_", ("a\rb_x000D_", False)),
    ],
)
def test_decodes_cell_types(cell, expected):
    assert [*xlsx.read_first_sheet(build_workbook([[None] * 27 + [cell]]))] == [
        (1, {27: expected})
    ]


def test_reads_all_rows_of_sheet_larger_than_read_buffer():
    rows = [[f"text {number}", number] for number in range(5000)]
    expected = [(n + 1, {0: (text, False), 1: (str(n), True)}) for text, n in rows]
    assert [*xlsx.read_first_sheet(build_workbook(rows))] == expected


def test_peak_decoding_memory_does_not_grow_with_row_count(monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_PER_RUN", 200)

    def measure_peak_bytes(num_rows):
        workbook = build_workbook(
            [["Sklep", "Kasa"], *[[f"Sklep{n % 50}", n] for n in range(num_rows)]],
            shared=False,
        )
        tracemalloc.start()
        try:
            assert (
                sum(
                    len(chunk["rows"])
                    for chunk in xlsx._iter_validated_chunks(workbook)
                )
                == num_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(20_000) < 1.2 * measure_peak_bytes(2000)


def test_corruption_in_last_chunk_rejects_whole_workbook(spark):
    # The last cell of the second workbook is deliberately invalid.
    rows = [["Kasa"], *[[n] for n in range(2 * xlsx.ROWS_PER_RUN)]]
    workbooks_df = make_deliveries_df(
        spark, build_workbook([*rows, [1]]), build_workbook([*rows, [number("one")]])
    )
    chunks_df = decode_sheets(workbooks_df).selectExpr(
        "problem IS NULL", "first_run", "array_size(rows)"
    )
    valid_chunks = [
        (True, True, xlsx.ROWS_PER_RUN),
        (True, False, xlsx.ROWS_PER_RUN),
        (True, False, 1),
    ]
    assert collect_rows(chunks_df) == normalize_rows(
        [*valid_chunks, (False, True, None)]
    )


def test_random_byte_corruption_is_detected_or_leaves_rows_unchanged():
    valid_workbook = build_workbook(ROWS)
    rng = random.Random(1)
    for _ in range(3000):
        corrupt_workbook = bytearray(valid_workbook)
        corrupt_workbook[rng.randrange(len(valid_workbook))] = rng.randrange(256)
        try:
            rows = [*xlsx.read_first_sheet(bytes(corrupt_workbook))]
        except xlsx.DAMAGE:
            continue
        assert rows == [*xlsx.read_first_sheet(valid_workbook)]


def test_colliding_headers_get_unique_column_names_writable_to_parquet(spark, tmp_path):
    workbook = build_workbook(
        [["sklep", "Sklep", "file_id", "sklep_2", "ROW_NO"], ["a", "b", "c", "d", "e"]]
    )
    typed_df = build_typed_table(
        decode_sheets(
            make_df(spark, [(7, "book", workbook)], schemas.WORKBOOK_DELIVERIES_SCHEMA)
        )
    )
    typed_df.write.parquet(str(tmp_path / "typed"))
    assert spark.read.parquet(str(tmp_path / "typed")).first().asDict() == {
        "file_id": 7,
        "row_no": 2,
        "ROW_NO_2": "e",
        "Sklep": "b",
        "file_id_2": "c",
        "sklep_3": "a",
        "sklep_2": "d",
    }


def test_file_extension_matching_is_case_insensitive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "A.XLSX").write_bytes(build_workbook(ROWS))
    (tmp_path / "in" / "B.Csv").write_text("Sklep\nSklep1\n")
    input_dir = str(tmp_path / "in")
    assert (
        read_workbook_folder(spark, input_dir).count()
        == read_csv_folder(spark, input_dir).count()
        == 1
    )
    assert collect_rows(
        ingest_csv_folder(spark, input_dir, str(tmp_path / "out")).accepted, "shop"
    ) == [("Sklep1",)]
