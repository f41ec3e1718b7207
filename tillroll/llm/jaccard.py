"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Comparing all sets of similar size is quadratic in the corpus, so prefix filtering (Bayardo et al., 2007)
generates candidates first: with shingles ordered rarest first, similar sets must share a prefix shingle.
Sets in a size band that share such a shingle are grouped under a pivot, and the groups are partitioned into
tiles in two passes. The first pass uses only signatures and prunes most members by bit count. The second
loads the remaining members' texts and computes exact intersections for pairs that pass the bound.

Each tile returns a spanning forest rather than all pairs. A group too large for one tile is first joined block
by block against its most central set; only members that remain unlinked are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.documents import (
    KEY_COLUMNS,
    shuffle_hash_join,
    deduplicate_by_key,
    doc_id_from_key,
    add_document_key,
    select_leader_rows,
)
from tillroll.llm.filters import build_hash_filter, might_contain
from tillroll.llm.shingle_sets import join_tile, shingle_sets, signature
from tillroll.llm.words import rebatch_by_text_size
from tillroll.operators.components import connected_components
from tillroll.operators.joins import attach
from tillroll.workspace import materialize, materialize_with_metrics

# Tuning parameters that never affect results. Shingles are counted in hash cells only to sort rare ones first.
CELLS = 1 << 20
CELL_SLICES = 64
# Target bytes of signatures or texts per tile, and the minimum size attributed to each member.
TILE_BYTES = 4 << 20
LEAST_BYTES = 512

_SLICES = "slice int, counts binary"
_SUMMARY = pa.struct(
    {
        "set": pa.int64(),
        "size": pa.int64(),
        "rare": pa.int64(),
        "signature": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
_SUMMARIES = "doc long, version long, set long, size long, rare long, signature binary, prefix array<long>"
_GROUP = ["pivot", "band"]

TileJoin = Callable[[DataFrame], DataFrame]


def _count_cells(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    cell_counts = np.zeros(CELLS, np.uint32)
    for block in rebatch_by_text_size(batches):
        np.add.at(
            cell_counts,
            np.concatenate([*shingle_sets(block["text"], shingle_words)]) % CELLS,
            np.uint32(1),
        )
    serialized_slices = [part.tobytes() for part in np.split(cell_counts, CELL_SLICES)]
    yield pa.record_batch(
        {"slice": np.arange(CELL_SLICES, dtype=np.int32), "counts": serialized_slices}
    )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                counts.as_buffer(), np.uint32
            ).astype(np.int64)
    for slice_id, counts in sums.items():
        yield pa.record_batch(
            {"slice": pa.array([slice_id], pa.int32()), "counts": [counts.tobytes()]}
        )


def _compute_frequency_classes(
    texts: DataFrame, shingle_words: int
) -> tuple[np.ndarray, int]:
    """Return each cell's log-scale frequency class (0 if its count is within noise) and the total shingle count."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_cells, shingle_words=shingle_words), _SLICES
    )
    cell_counts = np.zeros((CELL_SLICES, CELLS // CELL_SLICES), np.int64)
    for slice_id, counts in (
        partial_counts.repartition("slice").mapInArrow(_sum_slices, _SLICES).collect()
    ):
        cell_counts[slice_id] = np.frombuffer(counts, np.int64)
    median_count = np.median(cell_counts)
    excess = np.maximum(cell_counts - median_count, 0) // (
        5 * np.sqrt(median_count) + 16
    )
    return np.frexp(excess)[1].astype(np.uint8).ravel(), int(cell_counts.sum())


def _summarise_shingle_sets(
    batches: Iterable[pa.RecordBatch],
    shingle_words: int,
    threshold: Fraction,
    classes: Broadcast,
    mask: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and size of each document's shingle set.

    Only a set's first occurrence in each task gets a signature and a prefix.
    """
    seen_digests = set()
    for block in rebatch_by_text_size(batches):
        summaries = []
        for shingles in shingle_sets(block["text"], shingle_words):
            digest, size = int(shingles.sum()), len(shingles)
            frequency = classes.value[shingles % CELLS]
            summary = {
                "set": digest,
                "size": size,
                "rare": size - np.count_nonzero(frequency),
            }
            if size and digest not in seen_digests:
                seen_digests.add(digest)
                max_missing = (
                    size
                    * (threshold.denominator - threshold.numerator)
                    // threshold.denominator
                )
                summary["prefix"] = (
                    shingles[np.argsort(frequency, kind="stable")[: max_missing + 1]]
                    & mask
                )
                summary["signature"] = signature(shingles)
            summaries.append(summary)
        columns = [
            *block.select(KEY_COLUMNS).columns,
            *pa.array(summaries, _SUMMARY).flatten(),
        ]
        yield pa.record_batch(columns, [*KEY_COLUMNS, *_SUMMARY.names])


def _rare_shingle_ratio() -> Column:
    """Return the fraction of a set's shingles that are rare. Among near-duplicates, the least edited has the lowest."""
    return try_divide("rare", "size").alias("rarity")


def _size_band(size: Column) -> Column:
    return length(F.bin(size))


def _assign_prefix_groups(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``set`` to its candidate groups. Any two similar sets share at least one group."""
    size, position = col("size"), col("position")
    tokens = summaries.select(
        "set", "size", "rare", posexplode("prefix").alias("position", "token")
    )
    # Drop rare tokens that occur in only one set, as most do. Keep frequent tokens without co-locating them.
    is_frequent = position >= col("rare")
    token_window = Window.partitionBy("token", when(is_frequent, col("set")))
    is_shared = is_frequent | (
        F.min("set").over(token_window) < F.max("set").over(token_window)
    )
    shared_tokens = materialize(
        tokens.withColumn("shared", is_shared).filter("shared"), "shared-tokens"
    )

    # Two sets are compared in the size band of the smaller one.
    min_match_size = greatest(
        expr(f"size * {threshold.numerator} div {threshold.denominator}"), lit(1)
    )
    banded = shared_tokens.withColumn(
        "band", explode(sequence(_size_band(min_match_size), _size_band(size)))
    )
    buckets = banded.groupBy("token", "band").agg(
        F.min(struct(_rare_shingle_ratio(), "set"))["set"].alias("pivot"),
        F.min(size).alias("smallest"),
        (F.min("set") < F.max("set")).alias("several"),
    )
    buckets = buckets.filter(
        col("several") & (_size_band(col("smallest")) == col("band"))
    )
    # Positional filter: if this is the first token two sets share, only shingles from here on can overlap.
    max_overlap = size - position
    min_union = col("smallest") + position
    is_candidate = (
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return (
        attach(banded, buckets, ["token", "band"])
        .filter(is_candidate)
        .select(*_GROUP, "set")
        .distinct()
    )


def _payload_weight(payload: str) -> Column:
    return greatest(length(payload), lit(LEAST_BYTES)).cast("long")


def _blocks(condition: Column) -> Column:
    """Return the number of tile-sized blocks needed for the group members that match ``condition``."""
    return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / TILE_BYTES)


def _assign_shared_tile(total_weight: int | None) -> Column:
    """Return the tile id for a group that fits in one tile, shared with other groups in the same band."""
    return xxhash64("band", pmod("pivot", lit((total_weight or 0) // TILE_BYTES + 1)))


def _find_large_groups(members: DataFrame) -> DataFrame:
    centre = F.min(struct("rarity", "set"))["set"].alias("centre")
    return (
        members.groupBy(*_GROUP)
        .agg(_blocks(lit(True)).alias("blocks"), centre)
        .filter("blocks > 1")
    )


def _split_groups_by_signature(
    groups: DataFrame, sets: DataFrame, tile_join: TileJoin
) -> DataFrame:
    """Split groups wherever signatures rule out a match. Groups larger than a tile pass through unchanged."""
    with_signatures = groups.join(sets.drop("leader"), "set").withColumn(
        "weight", _payload_weight("signature")
    )
    members, (total_weight,) = materialize_with_metrics(
        with_signatures, "signatures", F.sum("weight")
    )
    large = _find_large_groups(members).select(*_GROUP)
    tiles = attach(members, large, _GROUP, "left_anti").withColumn(
        "tile", _assign_shared_tile(total_weight)
    )
    return tile_join(tiles).union(
        attach(members, large, _GROUP, "left_semi").select(*_GROUP, "set")
    )


def _attach_texts(
    groups: DataFrame, sets: DataFrame, texts: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return the group members, each joined to a representative document's text, and their total weight."""
    groups_by_set = groups.groupBy("set").agg(
        collect_set(struct(*_GROUP)).alias("groups")
    )
    candidates = groups_by_set.join(sets, "set").select("*", "leader.*").drop("leader")
    candidates, (count,) = materialize_with_metrics(
        candidates, "candidates", F.count("*")
    )
    prefiltered = texts.filter(
        might_contain(
            build_hash_filter(candidates, xxhash64(*KEY_COLUMNS), count),
            xxhash64(*KEY_COLUMNS),
        )
    )
    joined = (
        shuffle_hash_join(deduplicate_by_key(prefiltered), candidates, "inner")
        .drop(*KEY_COLUMNS)
        .withColumn("weight", _payload_weight("text"))
    )
    materialized, (total_weight,) = materialize_with_metrics(
        joined, "texts", F.sum(col("weight") * F.size("groups"))
    )
    return materialized.select("*", inline("groups")).drop("groups"), total_weight


def _with_root(
    rows: DataFrame, roots: DataFrame, column: str = "set", name: str = "root"
) -> DataFrame:
    """Add the component root of the set in ``column``. A set not linked to a smaller id is its own root."""
    root_lookup = roots.select(col("node").alias(column), col("root").alias(name))
    return attach(rows.drop(name), root_lookup, column, "left").withColumn(
        name, coalesce(name, column)
    )


def _build_remaining_tiles(
    members: DataFrame, large: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build tiles that compare each member not linked to its large group's centre with all other members.

    Blocks ``outside`` the centre's component are numbered first, then those ``inside``. A tile is a pair of blocks.
    """
    with_roots = _with_root(
        attach(members, _with_root(large, roots, "centre", "main"), _GROUP), roots
    )
    is_outside = col("root") != col("main")
    outside_blocks = col("outside")
    inside_blocks = col("inside")
    block_counts = _blocks(is_outside).alias("outside"), _blocks(~is_outside).alias(
        "inside"
    )
    unresolved_groups = materialize(
        with_roots.groupBy(*_GROUP).agg(*block_counts).filter(outside_blocks > 0),
        "unsettled-groups",
    )
    own_block = when(is_outside, pmod("set", outside_blocks)).otherwise(
        outside_blocks + pmod("set", inside_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(is_outside, outside_blocks + inside_blocks).otherwise(outside_blocks) - 1,
    )
    paired = attach(with_roots, unresolved_groups, _GROUP).withColumn(
        "other", explode(other_blocks)
    )
    tile_id = xxhash64(*_GROUP, least(own_block, "other"), greatest(own_block, "other"))
    return paired.select(*members.columns, tile_id.alias("tile"))


def _find_component_roots(
    members: DataFrame, total_weight: int | None, tile_join: TileJoin
) -> DataFrame:
    """Return the connected component ``root`` for each ``node``, a set with at least one edge."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        return tile_join(tiles).select(
            col("set").alias("node"), col("pivot").alias("neighbour")
        )

    large, (num_large_groups,) = materialize_with_metrics(
        _find_large_groups(members), "large-groups", F.count("*")
    )
    block_ids = when(col("set") == col("centre"), sequence(lit(0), col("blocks") - 1))
    block_ids = block_ids.otherwise(array(pmod("set", "blocks")))
    tile_ids = when(isnull("blocks"), array(_assign_shared_tile(total_weight)))
    tile_ids = tile_ids.otherwise(
        transform(block_ids, lambda block: xxhash64(*_GROUP, block))
    )
    tiled_members = attach(members, large, _GROUP, "left").select(
        *members.columns, explode(tile_ids).alias("tile")
    )
    roots = connected_components(find_edges(tiled_members))
    if num_large_groups:
        roots = connected_components(
            find_edges(_build_remaining_tiles(members, large, roots)).union(roots)
        )
    return roots


def _with_leaders(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's key, its shingle set ``size``, and the smallest key in its component as ``leader``."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    texts = add_document_key(docs).drop("row")
    classes, total_shingles = _compute_frequency_classes(texts, shingle_words)
    summarise = partial(
        _summarise_shingle_sets,
        shingle_words=shingle_words,
        threshold=threshold_fraction,
        classes=docs.sparkSession.sparkContext.broadcast(classes),
        # Truncate tokens to just enough bits to keep hash collisions rare.
        mask=(1 << min(total_shingles.bit_length() + 12, 63)) - 1,
    )
    summaries = materialize(texts.mapInArrow(summarise, _SUMMARIES), "shingle-sets")
    sets = summaries.filter("size > 0").groupBy("set", "size", _rare_shingle_ratio())
    sets = sets.agg(
        F.min(struct(*KEY_COLUMNS)).alias("leader"),
        F.max("signature").alias("signature"),
    )
    sets = materialize(sets, "distinct-sets").withColumn("root", col("set"))

    def tile_join(tiles: DataFrame) -> DataFrame:
        return tiles.groupBy("tile").applyInArrow(
            lambda tile: join_tile(tile, threshold_fraction, shingle_words),
            "pivot long, band int, set long",
        )

    groups = _split_groups_by_signature(
        _assign_prefix_groups(summaries, threshold_fraction), sets, tile_join
    )
    with_roots = _with_root(
        sets.select("set", "leader"),
        _find_component_roots(*_attach_texts(groups, sets, texts), tile_join),
    )
    leaders = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    assignments = attach(
        summaries, attach(with_roots.drop("leader"), leaders, "root"), "set", "left"
    )
    return assignments.select(
        *KEY_COLUMNS, "size", coalesce("leader", struct(*KEY_COLUMNS)).alias("leader")
    )


def similar_text_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingles are its distinct n-grams of ``shingle_words`` words; a shorter document forms a single
    shingle. Only A to Z are lower-cased, words are split on ASCII whitespace, and shingles are compared by
    64-bit hash. Two documents are linked when their Jaccard similarity is at least ``threshold``.

    A null or blank text has no shingles or links, so its component is its own id. Duplicate rows each receive
    their document's result, and other columns are ignored. ``component_id`` is null only if every id in the
    component is null.
    """
    return _with_leaders(docs, shingle_words, threshold).select(
        doc_id_from_key(struct(*KEY_COLUMNS)).alias("doc_id"),
        col("size").alias("n_shingles"),
        doc_id_from_key(col("leader")).alias("component_id"),
    )


def drop_similar_texts(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove near-duplicates, keeping one row with all its columns per ``similar_text_components`` component.

    The row with the smallest id is kept, with null ids sorting last. Texts without words have no links and are
    all kept, except that rows with the same id and text are deduplicated. Empty input gives empty output.
    """
    return select_leader_rows(docs, _with_leaders(docs, shingle_words, threshold))
