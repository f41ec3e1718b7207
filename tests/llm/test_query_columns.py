"""Check the named queries' derived columns against reference values for sample and edge-case documents."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    tokenizer_path,
)
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_jaccard import reference_components
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_simhash import distance, reference_fingerprint, partition
from tests.support import make_df, normalize_rows, collect_rows
from tillroll.llm import queries


def read_stored_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def tables(sample_dir):
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")[:12]
    half_repeated = f"{generate_text('twice', 15)} , {generate_text('twice', 15)} {generate_text('once', 29)}"
    synthetic_texts = [
        f"{items[2][1]} {items[10][1]}",
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    edge_cases = {doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None}
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    sample = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    return {
        "documents": [*sample, *edge_cases.items(), *enumerate(synthetic_texts, 950)],
        "benchmark": [(str(item_id), text) for item_id, text in items],
        "pages": [*pages, (9000, *pages[0][1:]), (9001, None, None), (9002, None, "")],
    }


@pytest.fixture(scope="module")
def data_dir(spark, tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    schemas = [
        DOCUMENTS_SCHEMA,
        "item_id string, text string",
        "page_id long, url string, html string",
    ]
    for (name, rows), schema in zip(tables.items(), schemas):
        make_df(spark, rows, schema).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_simhash_components(spark, tables, data_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in tables["documents"]
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 4
    ]
    expected = [
        (n, f"{fingerprints[n] % 2**64:016x}", min(ids))
        for ids in partition(fingerprints, edges)
        for n in ids
    ]
    assert collect_rows(queries.simhash_components(spark, data_dir)) == normalize_rows(
        expected
    )


def test_jaccard_components(spark, tables, data_dir):
    assert collect_rows(
        queries.jaccard_components(spark, data_dir)
    ) == reference_components(tables["documents"])


def test_document_shards(spark, tables, data_dir):
    actual = queries.document_shards(spark, data_dir).collect()
    shard_slots = defaultdict(list)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in tables["documents"]]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    for row in actual:
        shard_slots[row.shard].append(row.slot)
    assert set(shard_slots) <= set(range(24)) and all(
        sorted(slots) == [*range(len(slots))] for slots in shard_slots.values()
    )
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {24}


def test_benchmark_contamination(spark, tables, data_dir):
    overlaps = [
        reference_overlap(*row, tables["benchmark"]) for row in tables["documents"]
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hits,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hits > 0,
        )
        for doc_id, n_words, n_hits, _, ids in overlaps
    ]
    assert collect_rows(
        queries.benchmark_contamination(spark, data_dir)
    ) == normalize_rows(expected)
    assert max(row[3] for row in expected) > 1


def test_packed_pieces(spark, tables, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    sequence_lengths = defaultdict(int)
    tokens_by_doc = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in tables["documents"]
    }
    covered = defaultdict(list)
    for piece in sorted(
        queries.packed_pieces(spark, data_dir).collect(), key=lambda piece: piece.offset
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            np.array(
                token_ids[piece.start : piece.start + piece.length], "<u4"
            ).tobytes()
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(token_ids))
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        covered[piece.doc_id] += range(piece.start, piece.start + piece.length)
    assert all(
        sorted(covered[doc_id]) == [*range(len(token_ids))]
        for doc_id, token_ids in tokens_by_doc.items()
    )


def test_quality_rule_verdicts(spark, tables, data_dir):
    actual = queries.quality_rule_verdicts(spark, data_dir).collect()
    counts = (reference_counts(*row) for row in tables["documents"])
    expected = [
        (
            doc_id,
            words,
            characters,
            symbols,
            lines,
            repeats,
            words < 50 or 2 * repeats > words,
        )
        for doc_id, words, characters, symbols, _, lines, repeats in counts
    ]
    assert sorted(row[:7] for row in actual) == sorted(expected)
    assert [row[-1] for row in expected[-2:]] == [False, True]
    assert not any(row.kept and row.base_failed for row in actual)


def test_archived_pages(spark, tables, data_dir):
    payloads = {
        page_id: (html or "").encode() for page_id, _, html in sorted(tables["pages"])
    }
    max_page_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_page_ids[payload] == page_id
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert collect_rows(queries.archived_pages(spark, data_dir)) == normalize_rows(
        expected
    )
