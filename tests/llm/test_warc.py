"""Test WARC round trips with the archive reader and plain gzip. All pages and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import lit

from tests.support import make_df, normalize_rows, collect_rows
from tillroll.llm import filters, warc
from tillroll.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillroll.session import overriding

PAGES_SCHEMA = "page_id long, url string, payload binary"
WARC_LIKE_PAYLOAD = b"<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\xff\0</p>"
ROWS = [
    *[(n, f"http://example.org/{n}", b"<p>common</p>") for n in range(1, 30)],
    (40, "http://example.org/ż x\r\nInjected: 1", WARC_LIKE_PAYLOAD),
    (-41, None, WARC_LIKE_PAYLOAD),
    (42, "http://example.org/null", None),
    (43, "http://example.org/empty", b""),
    (None, "http://example.org/no-id", b""),
    *[(44, "http://example.org/twice", b"twice")] * 2,
    (45, "http://example.org/huge", b"huge " * 3_400_000),
]


def expected_records(min_bytes):
    for page_id, _, payload in ROWS:
        payload = payload or b""
        max_page_id = max(
            n for n, _, other in ROWS if (other or b"") == payload and n is not None
        )
        is_revisit = page_id != max_page_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", max_page_id) if is_revisit else ("response", None)
        yield page_id, *type_and_ref, digest, len(payload), hashlib.md5(
            payload
        ).hexdigest()


def read_resolved_records(spark, archive_dir):
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
        "md5(payload)",
    )
    return collect_rows(
        resolve_revisits(read_archives(spark, str(archive_dir))).selectExpr(*columns)
    )


@pytest.mark.parametrize("min_bytes", [0, 14])
def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path, min_bytes):
    conflicting_columns = dict.fromkeys(
        ["date", "sha1", "size", "original", "value", "volume"], lit("mine")
    )
    pages_df = make_df(spark, ROWS, PAGES_SCHEMA).withColumns(conflicting_columns)
    write_archives(pages_df, str(tmp_path / "warc"), min_bytes, file_bytes=3000)
    assert read_resolved_records(spark, tmp_path / "warc") == normalize_rows(
        expected_records(min_bytes)
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "warc").rglob("part-*")
    )
    assert (
        decompressed.count(b"<p>common</p>") == (29 if min_bytes else 1)
        and b"\nInjected" not in decompressed
    )


def test_records_are_gzip_members_and_revisit_references_response(spark, tmp_path):
    captured_at = datetime(2025, 1, 6, 12, tzinfo=timezone.utc)
    write_archives(
        make_df(spark, ROWS[:2], PAGES_SCHEMA),
        str(tmp_path / "warc"),
        captured_at=captured_at,
    )
    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "warc").rglob("part-*")
    )
    headers_by_type = {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        raw_headers, _, block = decompressor.decompress(remaining).partition(
            b"\r\n\r\n"
        )
        headers = dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_headers.decode()))
        remaining = decompressor.unused_data
        assert (
            raw_headers.startswith(b"WARC/1.1\r\n")
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        headers_by_type[headers["WARC-Type"]] = headers
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    assert (
        headers_by_type["revisit"]["WARC-Refers-To-Target-URI"]
        == "http://example.org/2"
    )
    assert (
        headers_by_type["revisit"]["WARC-Refers-To-Date"]
        == headers_by_type["response"]["WARC-Date"]
    )
    assert headers_by_type["response"]["WARC-Date"] == "2025-01-06T12:00:00Z"


def test_deduplicates_existing_archives_and_preserves_dates(spark, tmp_path):
    for year, rows in ((2020, ROWS[:-1:2]), (2021, ROWS[1:-1:2] + ROWS[-1:])):
        date = datetime(year, 1, 1, tzinfo=timezone.utc)
        write_archives(
            make_df(spark, rows, PAGES_SCHEMA),
            str(tmp_path / "old" / str(year)),
            captured_at=date,
        )
    deduplicate_archives(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert read_resolved_records(spark, tmp_path / "new") == normalize_rows(
        expected_records(0)
    )
    dates = dict(
        read_archives(spark, f"{tmp_path}/new", payloads=False)
        .select("page_id", "date")
        .collect()
    )
    assert (dates[1], dates[2]) == ("2020-01-01T00:00:00Z", "2021-01-01T00:00:00Z")


def test_reports_corrupt_records_and_leaves_orphan_revisit_unresolved(spark, tmp_path):
    revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:LOST\r\nContent-Length: 0"
    revisit += b"\r\n" * 4
    (tmp_path / "plain.warc").write_bytes(
        revisit + b"WARC/1.0\r\nContent-Length: 99\r\n\r\ncut off"
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(revisit)[:20])
    records_df = read_archives(spark, str(tmp_path))
    assert collect_rows(records_df, "record_type") == [
        ("damaged",),
        ("damaged",),
        ("revisit",),
    ]
    resolved_df = resolve_revisits(records_df)
    assert collect_rows(resolved_df, "payload_digest", "refers_to", "payload") == [
        ("LOST", None, None)
    ]
    with pytest.raises(ValueError, match="3 records"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "new"))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "warc"))
    assert read_resolved_records(spark, tmp_path / "warc") == []


def test_files_respect_size_limit_except_for_oversized_page(spark, tmp_path):
    sizes = [40_000] * 20 + [250_000] + [10] * 50
    rows = [(n, None, random.Random(n).randbytes(size)) for n, size in enumerate(sizes)]
    write_archives(
        make_df(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "warc"),
        file_bytes=100_000,
    )
    *other_sizes, max_size = sorted(
        file.stat().st_size for file in (tmp_path / "warc").rglob("part-*")
    )
    assert len(other_sizes) == 11 and max(other_sizes) <= 100_000 and max_size < 251_000
    records_df = read_archives(spark, str(tmp_path / "warc"))
    assert collect_rows(records_df, "page_id", "payload") == normalize_rows(
        (n, payload) for n, _, payload in rows
    )


@pytest.mark.parametrize(
    ("filter_bits", "most_joined"), [(filters.MAX_FILTER_BITS, 15), (1024, 3000)]
)
def test_filter_limits_joined_payloads_and_saturation_does_not_change_records(
    spark, tmp_path, monkeypatch, filter_bits, most_joined
):
    join_row_counts, original_attach = [], warc.attach

    def spy_attach(df, *args):
        join_row_counts.extend([df.count()] if "payload" in df.columns else [])
        return original_attach(df, *args)

    monkeypatch.setattr(warc, "attach", spy_attach)
    monkeypatch.setattr(filters, "MAX_FILTER_BITS", filter_bits)
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id", "'' AS url", "string(greatest(id, 999)) AS payload"
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_archives(pages_df, str(tmp_path / "warc"))
    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "warc"), payloads=False)
    )
    expected = [(n, 999 if n < 999 else None) for n in range(3000)]
    assert collect_rows(resolved_df, "page_id", "refers_to") == normalize_rows(expected)
    assert len(join_row_counts) == 1 and join_row_counts[0] <= most_joined
