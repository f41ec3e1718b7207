"""Tests for CSV ingestion and export. All malformed files and edge-case strings are synthetic."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, regexp_extract, spark_partition_id

from tests import support
from tests.support import make_df, normalize_rows, collect_rows
from tillroll import schemas
from tillroll.jobs.exports import export_baskets
from tillroll.jobs.ingest import ingest_csv, ingest_csv_folder
from tillroll.session import overriding
from tillroll.sinks.csv_export import write_report
from tillroll.sources import csv_folders
from tillroll.sources.csv_files import LINES_PER_CHUNK, audit_deliveries, parse_csv
from tillroll.sources.csv_folders import read_folder_lines, parse_folder_lines
from tillroll.sources.deliveries import read_csv_folder

HEADERS = {"a": "A", "b": "B"}

# Each Hypothesis example runs a Spark job, so batch many cases per example and disable shrinking.
FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)


def make_deliveries_df(spark, *texts):
    rows = [(index, f"file {index}", text) for index, text in enumerate(texts)]
    return make_df(spark, rows, schemas.CSV_DELIVERIES_SCHEMA)


def reference_split_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif state == "closed" or character == '"':
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def test_parses_each_file_with_its_own_header(spark):
    texts = [
        '\ufeffA,B\r\n1,"x,""y"""\r\n\r\n,""',
        'B,Till,"A"\n2,9, 3 \n',
        "B\n4",
        None,
        "",
    ]
    files_df = make_deliveries_df(spark, *texts)
    assert collect_rows(
        parse_csv(files_df, HEADERS), "file_id", "line_no", "a", "b"
    ) == normalize_rows(
        [
            (0, 2, "1", 'x,"y"'),
            (0, 4, None, None),
            (1, 2, " 3 ", "2"),
            (2, 2, None, "4"),
        ]
    )


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.text('",,ab \r\u2028ż', min_size=1, max_size=7), min_size=200, max_size=200
    )
)
def test_field_splitting_matches_reference_parser(spark, lines):
    expected = []
    for line_no, line in enumerate(lines, start=2):
        fields = reference_split_line(line)
        is_valid = fields is not None and len(fields) == 2
        values = [field or None for field in fields] if is_valid else [None, None]
        expected.append((line_no, "ok" if is_valid else "malformed", *values))
    parsed_df = parse_csv(
        make_deliveries_df(spark, "\r\n".join(["A,B", *lines])), HEADERS
    )
    assert collect_rows(parsed_df, "line_no", "status", "a", "b") == normalize_rows(
        expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    parsed_df = parse_csv(
        make_deliveries_df(spark, 'A,B\n1,"' + 'x"",' * 100_000 + '"'), HEADERS
    )
    assert parsed_df.first().b == 'x",' * 100_000


def test_large_file_is_parsed_by_multiple_tasks(spark):
    line_numbers = range(2, 12 * LINES_PER_CHUNK + 3)
    text = "\n".join(["A,B", *(f"{number},x" for number in line_numbers)])
    parsed_df = parse_csv(make_deliveries_df(spark, text), HEADERS).withColumn(
        "task", spark_partition_id()
    )
    rows = parsed_df.select("line_no", "a", "task").collect()
    assert sorted((row.line_no, row.a) for row in rows) == [
        (n, str(n)) for n in line_numbers
    ]
    assert len({row.task for row in rows}) > 1


def test_ingest_keeps_latest_delivery_and_quarantines_raw_malformed_lines(
    spark, tmp_path
):
    header = "Produkt ID,Sklep\n"
    files = [
        (1, "monday", header + "1,Sklep1\n2,Sk"),
        (3, "monday", header + '1,Sklep1\n#N/A,Sklep2\n3,"Sklep3'),
        (2, "tuesday", header + "4,Sklep4"),
        (4, "tuesday", None),
    ]
    result = ingest_csv(
        make_df(spark, files, schemas.CSV_DELIVERIES_SCHEMA), str(tmp_path)
    )
    assert collect_rows(result.accepted, "shop", "product_id") == [
        ("Sklep1", 1),
        ("Sklep2", None),
    ]
    assert collect_rows(result.quarantined, "file_name", "line_no", "line") == [
        ("monday", 4, '3,"Sklep3')
    ]


def test_audit_reports_issues_per_delivery(spark):
    files = [
        (1, "a", "\ufeffA,B\r\n1,2\r\n3"),
        (2, "a", "Till,B\n1,2"),
        (3, "b", None),
        (4, "c", '"A\n1'),
    ]
    audit_df = audit_deliveries(
        make_df(spark, files, schemas.CSV_DELIVERIES_SCHEMA), HEADERS
    )
    columns = (
        "file_id",
        "superseded",
        "missing_headers",
        "unknown_headers",
        "ok_lines",
        "malformed_lines",
    )
    assert collect_rows(audit_df, *columns) == [
        (1, True, (), (), 1, 1),
        (2, False, ("A",), ("Till",), 1, 0),
        (3, False, ("A", "B"), (), 0, 0),
        (4, False, ("A", "B"), (), 0, 1),
    ]


def test_file_ids_are_ordered_by_modification_time(spark, tmp_path):
    for name, content, mtime in [
        ("b.csv", b"A\n\xff", 1),
        ("a b.csv", "A\nż".encode(), 2),
    ]:
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    (tmp_path / "notes.txt").write_text("A\nskipped")
    parsed_df = parse_csv(read_csv_folder(spark, str(tmp_path)), HEADERS)
    assert collect_rows(parsed_df, "file_id", "a") == [(1, "\ufffd"), (2, "ż")]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_parsing_input_splits_matches_parsing_whole_files(
    spark, tmp_path, broadcast_bytes
):
    rng = random.Random(4)
    lines = [
        "".join(rng.choices('",,ab \rż\ufeff', k=rng.randrange(8))) for _ in range(600)
    ]
    texts = [
        "\r\n".join(["\ufeffB,Till,A", *lines, "1,2,3"]),
        "\n".join(["A,B", "x" * 900 + ",longer than a split", *lines, ""]),
        "A," + "h" * 900 + ",B\n1,2,3",
        "\ufeff\ufeffA,B\n1,2",
        "\nA,B\n1,2",
        "A,B",
        "",
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "257",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    file_id = regexp_extract("file_path", r"([0-9]+)\.csv", 1).cast("bigint")
    columns = ("file_id", "line_no", "status", "a", "b", "line")
    with overriding(spark, small_splits_conf):
        raw_df = read_folder_lines(spark.read, str(tmp_path))
        assert raw_df.select("split").distinct().count() > 10
        actual = collect_rows(
            parse_folder_lines(raw_df, HEADERS).withColumn("file_id", file_id), *columns
        )
    assert actual == collect_rows(
        parse_csv(make_deliveries_df(spark, *texts), HEADERS), *columns
    )


@pytest.mark.parametrize(
    ("layout", "is_one_file"), [({}, True), ({"single_file": False}, False)]
)
def test_write_report_defaults_to_single_file(spark, tmp_path, layout, is_one_file):
    with overriding(spark, support.NO_COALESCE_CONF):
        write_report(spark.range(500), str(tmp_path), [desc("id")], **layout)
    files = [file.read_text().split() for file in sorted(tmp_path.glob("*.csv"))]
    assert (len(files) == 1) == is_one_file
    assert [int(value) for _, *values in files for value in values] == list(
        range(499, -1, -1)
    )


SPECIAL_CHAR_TEXT = st.text('",\\\r\n\t #\0\ufeff\u2028a\U0001f34e', max_size=5)


@FEW_LARGE_EXAMPLES
@given(
    st.dictionaries(
        SPECIAL_CHAR_TEXT, st.lists(SPECIAL_CHAR_TEXT, max_size=3), min_size=120
    )
)
def test_exported_baskets_round_trip(spark, tmp_path_factory, baskets):
    output_dir = str(tmp_path_factory.getbasetemp() / "export")
    exported_df = export_baskets(
        make_df(spark, baskets.items(), "receipt_id string, items array<string>"),
        output_dir,
    )
    expected = [
        (receipt, len(items), ",".join(items)) for receipt, items in baskets.items()
    ]
    assert collect_rows(exported_df) == normalize_rows(expected)


def test_folder_ingest_tolerates_split_size_change_without_materializing_lines(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "large.csv").write_text(
        "Produkt ID\n" + "".join(f"{n}\n" for n in range(2, 3000))
    )
    materialized_dfs = []
    materialize = csv_folders.materialize

    def materialize_and_change_split_size(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        df.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_folders, "materialize", materialize_and_change_split_size)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = ingest_csv_folder(
            spark, str(tmp_path), str(tmp_path / "output")
        ).accepted
        assert [df.count() for df in materialized_dfs] == [7]
        unpinned_scan_df = read_folder_lines(spark.read, str(tmp_path / "large.csv"))
        with pytest.raises(Exception, match="other splits"):
            parse_folder_lines(unpinned_scan_df, HEADERS).collect()
    assert collect_rows(lines_df, "line_no", "product_id") == normalize_rows(
        (n, n) for n in range(2, 3000)
    )


def test_empty_folder_returns_no_lines(spark, tmp_path):
    assert (
        collect_rows(
            ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "output")).accepted
        )
        == []
    )


@pytest.mark.parametrize("shuffle", [True, False])
def test_no_lines_are_dropped_at_chunk_boundaries(spark, shuffle):
    lengths = [
        1,
        LINES_PER_CHUNK,
        LINES_PER_CHUNK + 1,
        LINES_PER_CHUNK + 2,
        2 * LINES_PER_CHUNK + 2,
    ]
    texts = ["\n".join(["A", *map(str, range(2, length + 1))]) for length in lengths]
    parsed_df = parse_csv(make_deliveries_df(spark, *texts), {"a": "A"}, shuffle)
    expected = [
        (line_no, str(line_no))
        for length in lengths
        for line_no in range(2, length + 1)
    ]
    assert collect_rows(parsed_df, "line_no", "a") == normalize_rows(expected)
