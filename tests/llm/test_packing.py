"""Test sum-of-squares bin packing against its definition, and packed token ids against the tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32, spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, tokenizer_path
from tests.support import collect_rows
from tillroll.llm import tokens
from tillroll.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents

ROWS = [
    (n, generate_text(n, int(random.Random(n).lognormvariate(2.5, 1))))
    for n in range(400)
]


def test_every_placement_minimises_the_sum_of_squares():
    rng = random.Random(5)
    packer = SumOfSquaresPacker(20)
    fill_levels = Counter()

    def placement_cost(sequence, length):
        new_levels = fill_levels + Counter({sequence: length})
        return sum(
            count**2
            for level, count in Counter(new_levels.values()).items()
            if level < 20
        )

    for length in (rng.randint(1, 20) for _ in range(400)):
        candidates = [
            sequence
            for sequence in range(len(fill_levels) + 1)
            if fill_levels[sequence] + length <= 20
        ]
        sequence, offset = packer.place(length)
        assert sequence in candidates and offset == fill_levels[sequence]
        assert placement_cost(sequence, length) == min(
            placement_cost(candidate, length) for candidate in candidates
        )
        fill_levels[sequence] += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    encoder = tokens.Encoder(Path(tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [text or "" for _, text in ROWS[:40] + EDGE_CASE_ROWS] + [
        "don't  It'S 'll 12,5",
        "ΟΔΟΣ ́a",
    ]
    for batch in (texts[:30], texts[30:], texts):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_chunks_reconstruct_documents_and_fill_sequences(spark):
    rows = [*ROWS, *EDGE_CASE_ROWS]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(), capacity=128, stream_documents=250
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), tuple(ids[start : start + 128]))
            for start in range(0, len(ids), 128)
        )
    chunks = sorted(packed.collect(), key=lambda chunk: chunk.offset)
    actual = (
        (c.doc_id, c.start, c.doc_tokens, tuple(np.frombuffer(c.ids, "<u4").tolist()))
        for c in chunks
    )
    assert Counter(actual) == expected

    sequences = defaultdict(bytes)
    for chunk in chunks:
        assert 4 * chunk.offset == len(
            sequences[chunk.sequence_id]
        ) and 4 * chunk.length == len(chunk.ids)
        sequences[chunk.sequence_id] += chunk.ids
    assert max(map(len, sequences.values())) == 4 * 128
    assert sum(map(len, sequences.values())) > 0.97 * 4 * 128 * len(sequences)
    assembled = assemble_sequences(packed, 128, pad_id=7).collect()
    padded = {
        sequence_id: (ids + b"\7\0\0\0" * 128)[: 4 * 128]
        for sequence_id, ids in sequences.items()
    }
    assert {row.sequence_id: row.ids for row in assembled} == padded


def test_packing_is_independent_of_input_partitioning(spark):
    single_partition, multi_partition = (
        pack_documents(
            documents(spark, ROWS, num_partitions),
            tokenizer_path(),
            64,
            stream_documents=100,
        )
        for num_partitions in (1, 5)
    )
    assert collect_rows(single_partition) == collect_rows(multi_partition)


def test_long_documents_are_spread_across_partitions_with_or_without_token_ids(spark):
    long_docs = documents(spark, [(n, generate_text(n, 5000)) for n in range(3)])
    with_ids, with_checksums = (
        pack_documents(long_docs, tokenizer_path(), 64, stream_bytes=9000, keep_ids=k)
        for k in (1, 0)
    )
    partition_counts = with_ids.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) >= 10
        and max(count for _, count in partition_counts) < 0.2 * with_ids.count()
    )
    assert collect_rows(with_checksums) == collect_rows(
        with_ids.withColumn("ids", crc32("ids"))
    )
