"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A level array counts the open sequences at each fill level. Each piece is placed to minimise the sum of the
squared counts, which keeps an open sequence available for almost any piece length, so most fill exactly.
Documents are hash-partitioned into streams of bounded size, and each stream is packed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.tokens import Encoder, broadcast_encoder
from tillroll.llm.words import ranges, slice_texts_by_size

ID_BYTES = 4
TOKENIZE_BYTES = 8 << 20

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to fixed-capacity sequences, numbered from 0 as they are opened."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.opened = 0
        self._open_at = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares when a sequence leaves or reaches each fill level.
        # Empty and full sequences are not counted, and leaving a level with no sequences has infinite cost.
        self._leaving = np.full(capacity + 1, np.inf)
        self._reaching = np.ones(capacity + 1)
        self._leaving[0] = self._reaching[capacity] = 0

    def _recount(self, level: int) -> None:
        count = len(self._open_at[level])
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._reaching[level] = 1 + 2 * count

    def place(self, length: int) -> tuple[int, int]:
        """Place the next piece and return its sequence and offset. Ties go to the highest fill level."""
        max_level = self.capacity - length
        costs = self._leaving[: max_level + 1] + self._reaching[length:]
        level = max_level - int(costs[::-1].argmin())
        if level:
            sequence = self._open_at[level].pop()
            self._recount(level)
        else:
            sequence, self.opened = self.opened, self.opened + 1
        if level < max_level:
            self._open_at[level + length].append(sequence)
            self._recount(level + length)
        return sequence, level


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in slice_texts_by_size(batch["text"], TOKENIZE_BYTES):
            ids, offsets = encoder().encode(batch["text"][block])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )


def _assign_sequence_positions(capacity: int) -> Column:
    """Return each row's ``sequence`` within its stream and its ``offset``. Only lengths are sent to Python."""

    def place_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = SumOfSquaresPacker(capacity)
        for lengths in batches:
            placements = np.array(
                [packer.place(length) for length in lengths.to_pylist()], np.int64
            )
            yield pa.StructArray.from_arrays(
                list(placements.T.copy()), ["sequence", "offset"]
            )

    # Each result depends on the preceding rows, so Spark must not push filters below this UDF.
    return arrow_udf(place_pieces, "sequence long, offset long").asNondeterministic()(
        "length"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    stream_documents: int = 10_000,
    stream_bytes: int = 64 << 20,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``; a null or empty text yields only
    ``end_id``. A document is split only if it exceeds the capacity, into full sequences plus a remainder.
    Every row is packed, including duplicates.

    Returns ``doc_id``, the piece's ``start`` in the document and its ``length``, ``doc_tokens``, its ``ids``
    as little-endian unsigned 32-bit integers, and its ``sequence_id`` and ``offset`` in that sequence. Each
    stream packs its longest pieces first so that short ones fill the gaps. The result is independent of the
    input partitioning. Each stream runs as one task and holds about ``stream_documents`` documents or
    ``stream_bytes`` of text, whichever is smaller. If ``keep_ids`` is false, placements are unchanged, but
    the ``ids_crc32`` checksum is shuffled and returned instead of the ids.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    num_docs, total_bytes = docs.agg(F.count("*"), F.sum(octet_length("text"))).first()
    num_streams = (
        max(num_docs // stream_documents, (total_bytes or 0) // stream_bytes) + 1
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    text = make_valid_utf8(coalesce("text", lit("")))
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    pieces = texts.mapInArrow(
        partial(_tokenize_and_split, encoder=encoder, capacity=capacity, end_id=end_id),
        _PIECES_SCHEMA,
    )
    output_columns = [*pieces.columns[:-1], "ids" if keep_ids else "ids_crc32"]
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    stream_id = pmod(xxhash64("doc_id", "start", "ids_crc32"), lit(num_streams)).cast(
        "int"
    )
    # Use one partition per stream. Hash partitioning on the stream id would put several streams in some partitions.
    partitioned = pieces.withColumn("stream", stream_id).repartitionById(
        num_streams, "stream"
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        desc("length"), "doc_id", "start", "ids_crc32", "doc_tokens"
    )
    packed = sorted_pieces.select(*output_columns, "stream").withColumn(
        "place", _assign_sequence_positions(capacity)
    )
    return packed.select(
        *output_columns,
        (shiftleft(col("stream").cast("long"), 32) + col("place.sequence")).alias(
            "sequence_id"
        ),
        "place.offset",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            call_function(
                "rpad", concatenated_ids, lit(capacity * ID_BYTES), padding
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
