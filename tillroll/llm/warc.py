"""Deduplicated WARC archives that store each payload once, with revisit records for its other captures.

Only headers are shuffled by payload digest, and they are aggregated map-side, so even a payload shared by
a third of all pages causes no skew. Two size-bounded hash filters then classify nearly every page as a
response or a revisit, so payloads go from the scan to the files without a shuffle. Files are committed by
Spark's own writer, which makes them safe against executor loss on any file system.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.filters import build_hash_filter, might_contain
from tillroll.llm.warc_format import record, records
from tillroll.llm.words import BLOCK_BYTES, slice_texts_by_size
from tillroll.operators.joins import attach
from tillroll.workspace import materialize, materialize_with_metrics

HEADERS = (
    "file string, record_type string, record_id string, page_id long, url string, date string, "
    "refers_to_record string, payload_digest string, payload_bytes long"
)

FILE_BYTES = 64 << 20


def _encode_records(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield serialized records, each with a ``volume`` that is the index of its output file within the task.

    Each record's trailing zero byte is stripped, and the text writer restores it as the line separator. A gzip
    member ends with the high byte of its uncompressed length; if that is non-zero, an empty member is appended.
    """
    volume = volume_bytes = 0
    for batch in batches:
        for block in slice_texts_by_size(batch["payload"]):
            values, volumes = [], []
            for member in map(record, batch[block].to_pylist()):
                member += gzip.compress(b"", mtime=0) if member[-1] else b""
                if volume_bytes and volume_bytes + len(member) > file_bytes:
                    volume, volume_bytes = volume + 1, 0
                volume_bytes += len(member)
                values.append(member[:-1])
                volumes.append(volume)
            yield pa.record_batch({"value": values, "volume": volumes})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a gzipped WARC record for each row of ``page_id``, ``url`` and ``payload`` to a new folder.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest id is written as
    a response and the rest as revisits. A null payload is treated as empty, a null url as ``about:blank``, and a
    null id as the smallest. Rows that tie for the largest id are all responses. Other columns are ignored,
    regardless of name, and empty input produces a folder with no archives.

    Files are named ``volume=<n>/part-*``. A file exceeds ``file_bytes`` only if it holds a single record.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    _write_records(pages, lit(date), folder, min_revisit_bytes, file_bytes)


def _select_responses(
    captures: DataFrame, headers: DataFrame, revisits: DataFrame, count: int
) -> DataFrame:
    """Return the captures that are not in ``revisits``, which has ``count`` rows.

    A capture that fails the revisit filter is a response. One that passes it, but fails a second filter built from
    its false positives, is a revisit. Only the few that pass both go through the anti-join with their payloads.
    """
    join_keys = ["page_id", "sha1"]
    capture_hash = xxhash64("page_id", "url", "date")
    secondary_hash = xxhash64(capture_hash)
    maybe_revisit = might_contain(
        build_hash_filter(revisits, capture_hash, count), capture_hash
    )
    false_positives = attach(
        headers.where(maybe_revisit), revisits.select(join_keys), join_keys, "left_anti"
    )
    maybe_response = might_contain(
        build_hash_filter(false_positives, secondary_hash, count), secondary_hash
    )
    verified_responses = attach(
        captures.where(maybe_revisit & maybe_response),
        revisits.select(join_keys),
        join_keys,
        "left_anti",
    )
    return captures.where(~maybe_revisit).union(verified_responses)


def _write_records(
    pages: DataFrame, date: Column, folder: str, min_revisit_bytes: int, file_bytes: int
) -> None:
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        date.alias("date"),
        unhex(sha1(payload)).alias("sha1"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    headers = materialize(captures.drop("payload"), "warc-headers")
    eligible = headers.where(col("size") >= min_revisit_bytes)
    originals = eligible.groupBy("sha1").agg(
        F.max(struct("page_id", "url", "date")).alias("original")
    )
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    revisits, (count,) = materialize_with_metrics(
        attach(eligible, originals, "sha1").where(~is_original),
        "warc-revisits",
        F.count("*"),
    )
    output_rows = _select_responses(captures, headers, revisits, count).unionByName(
        revisits, allowMissingColumns=True
    )
    encoded = output_rows.mapInArrow(
        partial(_encode_records, file_bytes=file_bytes), "value binary, volume long"
    )
    writer = encoded.select(col("value").cast("string"), "volume").write.partitionBy(
        "volume"
    )
    writer.text(folder, compression="none", lineSep="\0")


def _decode_records(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in records(content.as_py()):
                rows.append(row | {"file": path})
                buffered_bytes += 1024 + (row.get("payload_bytes") or 0)
                if buffered_bytes >= 4 * BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``HEADERS`` and ``payload`` of each record under a folder. Each archive must be smaller than 2 GB.

    Payload size and digest are computed from the bytes read. Until it is resolved, a revisit has only
    the digest declared in its header.
    """
    schema = StructType.fromDDL(f"{HEADERS}, payload binary" if payloads else HEADERS)
    files = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    ).select("path", "content")
    return files.mapInArrow(
        partial(_decode_records, schema=to_arrow_schema(schema)), schema
    )


def resolve_revisits(warc_records: DataFrame) -> DataFrame:
    """Return the response and revisit records, with each revisit joined to a response on payload digest.

    A revisit gets that response's ``payload_bytes``, its ``payload`` if the input has that column, and its page id
    as ``refers_to``. If several responses match, the largest id is used; if none does, these columns are null.
    """
    warc_records = materialize(warc_records, "warc-records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in warc_records.columns
    ]
    responses = warc_records.where(col("record_type") == "response")
    revisits = warc_records.where(col("record_type") == "revisit").drop(
        "refers_to", *payload_columns
    )
    revisited = attach(
        responses,
        revisits.select("payload_digest").distinct(),
        "payload_digest",
        "left_semi",
    )
    original = F.max(struct(col("page_id").alias("refers_to"), *payload_columns)).alias(
        "original"
    )
    originals = (
        revisited.groupBy("payload_digest")
        .agg(original)
        .select("payload_digest", "original.*")
    )
    resolved = attach(revisits, originals, "payload_digest", "left")
    return responses.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Rewrite the captures in ``source`` to ``target`` with new headers, deduplicated as in ``write_archives``.

    Each capture keeps its id, URL, date and payload; other headers and other record types are dropped.
    Raises ``ValueError`` before writing if any payload is damaged or missing.
    """
    damaged = read_archives(spark, source, payloads=False).where(
        col("record_type") == "damaged"
    )
    captures = resolve_revisits(read_archives(spark, source))
    if (
        invalid_count := damaged.count()
        + captures.where(isnull("payload_bytes")).count()
    ):
        raise ValueError(
            f"{invalid_count} records are damaged, or revisit a response that is not among the archives"
        )
    _write_records(captures, col("date"), target, min_revisit_bytes, file_bytes)
