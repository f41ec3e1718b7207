"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-points join (Afrati et al., 2012).

The anchors are the codewords of a covering code. Each fingerprint is assigned to its nearest anchor as a
build-side entry (``resident``), and replicated as a probe-side entry to every anchor within the covering radius
plus the threshold. By the triangle inequality it therefore probes the nearest anchor of every fingerprint within
the threshold, so joining the two sides on the anchor misses no match.

A single code over all 64 bits would need many thousands of probes per fingerprint, or have so few anchors
that each receives a large part of the corpus. Each 32-bit half is therefore covered separately, with a Hamming
code of radius 1 and its share of the threshold: fingerprints within 4 bits are within 2 in the low half or
within 1 in the high half. This gives 188 probes per fingerprint over 2^28 anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.llm.documents import (
    KEY_COLUMNS,
    doc_id_from_key,
    add_document_key,
    select_leader_rows,
    apply_text_kernel,
)
from tillroll.llm.words import slice_by_weight, counts_to_offsets, ranges
from tillroll.operators.components import connected_components
from tillroll.operators.joins import attach
from tillroll.workspace import materialize, materialize_with_metrics

SEED = 42
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# These control partitioning and never affect results. Anchors with the same leading bits form a bucket. A skewed
# bucket is split into tiles, each with a subset of its build entries (RESIDENTS) and probe entries (VISITORS).
BUCKET_RESIDENTS = 1024
TILE_RESIDENTS = 2048
TILE_VISITORS = 400_000
TASK_FINGERPRINTS = 100_000
STEP_SIZE = 1 << 20

_ENTRY = [("anchor", "<u4"), ("fingerprint", "<i8")]
_PARCELS = "bucket long, resident boolean, entries int, parcel binary"


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(length))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle
    counts as one shingle, and a text with no words has fingerprint zero.
    """
    return apply_text_kernel(
        lambda texts: pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        ),
        "long",
    )


def _compute_syndromes(halves: np.ndarray) -> np.ndarray:
    """Return the XOR of the set-bit positions of each value. Anchors are the values with syndrome 0."""
    parity_masks = [
        sum(1 << bit for bit in range(32) if bit >> digit & 1) for digit in range(5)
    ]
    return sum(
        (np.bitwise_count(halves & mask) & 1) << digit
        for digit, mask in enumerate(parity_masks)
    )


def _bit_flips_within_radius(radius: int) -> list[np.ndarray]:
    """Return, for each syndrome, the XOR masks that map a value with that syndrome to an anchor within ``radius``."""
    bit_combinations = (
        bits for weight in range(radius + 1) for bits in combinations(range(32), weight)
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint32
    )
    syndromes = _compute_syndromes(flip_masks)
    return [flip_masks[syndromes == syndrome] for syndrome in range(32)]


def _replicate_to_anchors(
    fingerprints: np.ndarray, half: int, flip_masks: list[np.ndarray]
) -> np.ndarray:
    """Replicate each fingerprint to every anchor obtained by applying ``flip_masks`` to the given half."""
    halves = (fingerprints >> 32 * half).astype(np.uint32)
    syndromes = _compute_syndromes(halves)
    replicas = []
    for syndrome in np.unique(syndromes):
        has_syndrome = syndromes == syndrome
        entries = np.empty((has_syndrome.sum(), len(flip_masks[syndrome])), _ENTRY)
        entries["anchor"] = halves[has_syndrome, None] ^ flip_masks[syndrome]
        entries["fingerprint"] = fingerprints[has_syndrome, None]
        replicas.append(entries.ravel())
    return np.concatenate(replicas)


def _pack_buckets(
    entries: np.ndarray, half: int, resident: bool, bucket_bits: int
) -> pa.RecordBatch:
    """Pack the entries into one binary row per bucket, which shuffles much faster than one row per entry."""
    bucket = entries["anchor"].astype(np.int64) >> 32 - bucket_bits
    order = np.argsort(
        bucket.astype(np.min_scalar_type(1 << bucket_bits)), kind="stable"
    )
    bucket_ids, sizes = np.unique(bucket, return_counts=True)
    offsets = (counts_to_offsets(sizes) * entries.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries[order].tobytes())]
    return pa.record_batch(
        {
            "bucket": 2 * bucket_ids + half,
            "resident": np.full(len(bucket_ids), resident),
            "entries": sizes.astype(np.int32),
            "parcel": pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers),
        }
    )


def _replicate(
    batches: Iterable[pa.RecordBatch], max_distance: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed entries for rows of ``half`` and ``fingerprint``. Input sorted by that half spans few buckets."""
    build_masks = [masks[:1] for masks in _bit_flips_within_radius(COVERING_RADIUS)]
    thresholds = [max_distance // 2, max(max_distance - 1, 0) // 2]
    probe_masks = [
        _bit_flips_within_radius(COVERING_RADIUS + threshold)
        for threshold in thresholds
    ]
    bucket_bits = min((count // BUCKET_RESIDENTS).bit_length(), 32)
    for batch in batches:
        for half, masks in enumerate(probe_masks):
            fingerprints = batch["fingerprint"].to_numpy()[
                batch["half"].to_numpy() == half
            ]
            for chunk in slice_by_weight(
                np.full(len(fingerprints), len(masks[1])), STEP_SIZE
            ):
                yield _pack_buckets(
                    _replicate_to_anchors(fingerprints[chunk], half, build_masks),
                    half,
                    True,
                    bucket_bits,
                )
                yield _pack_buckets(
                    _replicate_to_anchors(fingerprints[chunk], half, masks),
                    half,
                    False,
                    bucket_bits,
                )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce edges, given as two rows of endpoints, to one edge from each node to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _compare_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare probe entries with the build entries of the same anchor. Return a spanning forest, not all pairs."""
    build_side, probe_side = (
        np.frombuffer(b"".join(tile["parcel"].filter(side_mask).to_pylist()), _ENTRY)
        for side_mask in (tile["resident"], ~tile["resident"].to_numpy())
    )
    build_side = build_side[np.argsort(build_side["anchor"])]
    starts = np.searchsorted(build_side["anchor"], probe_side["anchor"])
    candidate_counts = (
        np.searchsorted(build_side["anchor"], probe_side["anchor"], side="right")
        - starts
    )
    edges = np.empty((2, 0), np.int64)
    for chunk in slice_by_weight(candidate_counts, STEP_SIZE):
        probes = np.repeat(probe_side["fingerprint"][chunk], candidate_counts[chunk])
        candidates = build_side["fingerprint"][
            ranges(starts[chunk], candidate_counts[chunk])
        ]
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        ) & (probes != candidates)
        edges = _to_star_edges(
            np.hstack([edges, np.stack([probes[is_match], candidates[is_match]])])
        )
    return pa.table({"node": edges[0], "neighbour": edges[1]})


def _split_into_tiles(packed_entries: DataFrame) -> DataFrame:
    """Split skewed buckets into a tile grid, replicating build entries across a row and probe entries down a column."""
    is_build = col("resident")
    grids = packed_entries.groupBy("bucket").agg(
        ceil(F.sum(when(is_build, col("entries"))) / TILE_RESIDENTS).alias("rows"),
        ceil(F.sum(when(~is_build, col("entries"))) / TILE_VISITORS).alias("columns"),
    )
    skewed_buckets = materialize(
        grids.filter(col("rows") * col("columns") > 1), "crowded-buckets"
    )
    rows = coalesce("rows", lit(1))
    columns = coalesce("columns", lit(1))
    salt = pmod(xxhash64("parcel"), when(is_build, rows).otherwise(columns))
    tiles = when(
        is_build, transform(sequence(lit(0), columns - 1), lambda c: salt * columns + c)
    )
    tiles = tiles.otherwise(
        transform(sequence(lit(0), rows - 1), lambda r: r * columns + salt)
    )
    with_grid = attach(packed_entries, skewed_buckets, "bucket", "left")
    return with_grid.select(
        "bucket", "resident", "parcel", explode(tiles).alias("tile")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same connected components as all pairs within ``max_distance``.

    ``count`` is the approximate number of distinct ``fingerprint`` values in ``fingerprints``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    num_partitions = max(
        count // TASK_FINGERPRINTS,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    halves = array(
        col("fingerprint").bitwiseAND(2**32 - 1), shiftrightunsigned("fingerprint", 32)
    )
    # Use a total order so that a retried task produces the same packed rows for the same tiles.
    sort_columns = ["value", "fingerprint", "half"]
    packed_entries = (
        fingerprints.select("fingerprint", posexplode(halves).alias("half", "value"))
        .repartitionByRange(num_partitions, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            partial(_replicate, max_distance=max_distance, count=count), _PARCELS
        )
    )
    tiles = _split_into_tiles(packed_entries).groupBy("bucket", "tile")
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, max_distance), "node long, neighbour long"
    )


def _with_leaders(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, its ``fingerprint``, and the minimum key in its component as ``leader``."""
    fingerprints = materialize(
        add_document_key(docs).select(
            *KEY_COLUMNS, fingerprint(shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct, (count,) = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY_COLUMNS)).alias("leader")
        ),
        "distinct",
        F.count("*"),
    )
    roots = connected_components(build_fingerprint_edges(distinct, count, max_distance))
    with_roots = attach(
        distinct, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    leaders = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    return attach(
        fingerprints,
        attach(with_roots.drop("leader"), leaders, "root").drop("root"),
        "fingerprint",
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. Texts with no words
    all have fingerprint zero and so share a component. ``component_id`` is null only if all its ids are null.
    """
    return _with_leaders(docs, shingle_words, max_distance).select(
        doc_id_from_key(struct(*KEY_COLUMNS)).alias("doc_id"),
        "fingerprint",
        doc_id_from_key(col("leader")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns."""
    return select_leader_rows(docs, _with_leaders(docs, shingle_words, max_distance))
