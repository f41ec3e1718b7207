"""A prefix trie of conversation turns, used to measure the savings from sharing common prefixes.

Each conversation is encoded as a path of fixed-width steps, so sorting paths as bytes gives a depth-first
traversal of the trie. Sampled splitters range-partition that order into shards. A node that spans several
shards lies on a splitter's path, and the trie of those paths, the skeleton, is broadcast. Each shard computes
all other nodes in one stack-based scan and emits partial aggregates for skeleton nodes, which are then merged.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    pmod,
    regexp_count,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    substring_index,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.operators.joins import union_all
from tillroll.operators.ranking import with_global_row_number
from tillroll.workspace import materialize, materialize_with_metrics

# Bytes per encoded turn: 16 from its digest, followed by 4 for its word count.
STEP = 20

# These settings only affect how work is partitioned, never the result. Splitters are truncated if necessary
# to at most SKELETON_TURNS steps in total, which bounds all collected and broadcast data.
SHARD_TURNS = 500_000
MAX_SHARDS = 1 << 15
SKELETON_TURNS = 1 << 20
SAMPLES_PER_SHARD = 32
BATCH_ROWS = 8192

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = pa.schema(
    {
        **dict.fromkeys(
            ["parent_conv_id", "parent_node", "node", "conv_id", "depth", *_SUMS],
            pa.int64(),
        ),
        **dict.fromkeys(["n_words", "n_ends"], pa.int64()),
        **dict.fromkeys(["ends_sha256", "ends"], pa.string()),
    }
)
_DIGESTS = pa.schema({"node": pa.int64(), "ends_sha256": pa.string()})


class _Splitter(NamedTuple):
    """A shard's lower bound, with the skeleton node ID at each depth of its path."""

    path: bytes
    conv_id: int
    nodes: list[int]


def _count_common_turns(left: bytes, right: bytes) -> int:
    end = min(len(left), len(right))
    mismatches = (
        i for i in range(0, end, STEP) if left[i : i + STEP] != right[i : i + STEP]
    )
    return next(mismatches, end) // STEP


def _encode_turn() -> Column:
    """Return a struct of the turn number and hex-encoded step, the sort key for a conversation's turns."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = sha2(concat_ws(":", length(role), role, text), 256).substr(1, 32)
    word_count = lpad(F.hex(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))), 8, "0")
    return struct("turn", concat(digest, word_count).alias("step")).alias("entry")


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the ``path`` of each ``conv_id``. Texts are hashed map-side, so they are never shuffled."""
    conv_id = col("conv_id").cast("long")
    steps = [turns.select(conv_id, _encode_turn())]
    if conversations is not None:
        steps.append(conversations.select(conv_id))
    path = unhex(array_join(sort_array(collect_list("entry"))["step"], ""))
    return (
        union_all(steps)
        .where(isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(path.alias("path"))
    )


def _path_weight() -> Column:
    return length("path") / STEP + 1


def _compute_splitters(paths: DataFrame, total_weight: float) -> list[_Splitter]:
    """Choose splitters that balance turns across shards. The ID breaks ties between identical conversations."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    num_shards = min(max(int(total_weight) // SHARD_TURNS + 1, parallelism), MAX_SHARDS)
    probability = _path_weight() * num_shards * SAMPLES_PER_SHARD / total_weight
    sample = paths.where(pmod(xxhash64("conv_id"), lit(2**53)) < probability * 2**53)
    sample = sample.withColumn(
        "path", substring("path", 1, SKELETON_TURNS // num_shards * STEP)
    )
    quantiles = with_global_row_number(sample, ["path", "conv_id"]).where(
        col("position") % SAMPLES_PER_SHARD == 0
    )
    bounds = (
        quantiles.where(col("position") < num_shards * SAMPLES_PER_SHARD)
        .select("path", "conv_id")
        .collect()
    )

    splitters = [_Splitter(b"", -(2**63), [0])]
    node_ids = count(1)
    for path, conv_id in sorted(bounds):
        common_turns = _count_common_turns(splitters[-1].path, path)
        nodes = [
            *splitters[-1].nodes[: common_turns + 1],
            *islice(node_ids, len(path) // STEP - common_turns),
        ]
        splitters.append(_Splitter(bytes(path), conv_id, nodes))
    return splitters


def _assign_shard(skeleton: Broadcast) -> Column:
    def find_shards(paths: pa.Array, conv_ids: pa.Array) -> pa.Array:
        rows = zip(paths.to_pylist(), conv_ids.to_pylist())
        shards = [
            bisect_right(skeleton.value, row, key=itemgetter(0, 1)) - 1 for row in rows
        ]
        return pa.array(shards, pa.int32())

    return arrow_udf(find_shards, "int")("path", "conv_id")


class _OpenNode:
    """A node on a shard's scan stack. ``lower`` and ``upper`` are the splitters whose paths contain it, if any.

    To avoid double counting, a node makes its one-time contributions to its ancestors only in its last
    shard, where it has no upper splitter.
    """

    def __init__(
        self, depth: int, step: bytes, lower: _Splitter | None, upper: _Splitter | None
    ) -> None:
        self.depth = depth
        self.lower = lower
        self.upper = upper
        self.words = int.from_bytes(step[16:], "big")
        self.number = (lower or upper).nodes[depth] if lower or upper else None
        self.conv_id = 2**63 - 1
        self.convs = 0
        self.children = 0
        self.leaves = 0
        self.saved = 0
        self.ends: list[str] = []
        self.finished_children: list[tuple] = []

    def child(self, path: bytes) -> _OpenNode:
        step_slice = slice(self.depth * STEP, (self.depth + 1) * STEP)
        step = path[step_slice]
        bounds = (
            bound if bound and bound.path[step_slice] == step else None
            for bound in (self.lower, self.upper)
        )
        return _OpenNode(self.depth + 1, step, *bounds)

    def end(self, conv_id: int) -> None:
        self.conv_id, self.convs = min(self.conv_id, conv_id), self.convs + 1
        self.ends.append(str(conv_id))

    def close(self, parent: _OpenNode | None) -> Iterator[tuple]:
        """Yield the buffered child rows, then this node's row unless it must wait for the parent's minimum ID."""
        is_last_shard = self.upper is None
        self.saved += (self.convs - is_last_shard) * self.words
        self.leaves += is_last_shard and not self.children
        digest, ends = None, ",".join(self.ends)
        if self.number is None:
            digest = hashlib.sha256(ends.encode()).hexdigest()
            ends = None
        sums = self.convs, self.children, self.leaves, self.saved
        row = (
            self.number,
            self.conv_id,
            self.depth,
            *sums,
            self.words,
            len(self.ends),
            digest,
            ends,
        )
        yield from ((self.conv_id, None, *child) for child in self.finished_children)
        if parent and parent.number is None:
            parent.finished_children.append(row)
        else:
            yield None, parent and parent.number, *row
        if parent:
            parent.conv_id = min(parent.conv_id, self.conv_id)
            parent.convs += self.convs
            parent.children += is_last_shard
            parent.leaves += self.leaves
            parent.saved += self.saved


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )


def _scan(rows: Iterator[tuple], splitters: list[_Splitter]) -> Iterator[tuple]:
    """Yield trie nodes from sorted ``(shard, path, conv_id)`` rows."""
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        upper = splitters[shard + 1] if shard + 1 < len(splitters) else None
        stack = [None, _OpenNode(0, b"", splitters[shard], upper)]
        previous_path = b""
        for _, path, conv_id in shard_rows:
            common_turns = _count_common_turns(previous_path, path)
            while stack[-1].depth > common_turns:
                yield from stack.pop().close(stack[-1])
            while stack[-1].depth * STEP < len(path):
                stack.append(stack[-1].child(path))
            stack[-1].end(conv_id)
            previous_path = path
        while stack[-1]:
            yield from stack.pop().close(stack[-1])


def _scan_shards(
    batches: Iterable[pa.RecordBatch], skeleton: Broadcast
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(_scan(_rows(batches), skeleton.value), _NODES)


def _chain_digests(fragments: Iterator[tuple]) -> Iterator[tuple]:
    """Hash each node's ID list incrementally, since SHA-256 must consume the fragments in order."""
    for node, node_fragments in groupby(fragments, itemgetter(0)):
        digest = hashlib.sha256()
        for index, (_, ends) in enumerate(node_fragments):
            digest.update(f"{',' if index else ''}{ends}".encode())
        yield node, digest.hexdigest()


def _merge_partial_nodes(partials: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates into one row per skeleton node."""
    first_end_id = substring_index("ends", ",", 1).cast("long")
    fragments = partials.where("n_ends > 0").select("node", "ends").repartition("node")
    digests = fragments.sortWithinPartitions("node", first_end_id).mapInArrow(
        lambda batches: _to_record_batches(_chain_digests(_rows(batches)), _DIGESTS),
        from_arrow_schema(_DIGESTS),
    )
    sums = [F.sum(name).alias(name) for name in [*_SUMS, "n_ends"]]
    min_conv_id = F.min("conv_id").alias("conv_id")
    nodes = partials.groupBy("node", "parent_node", "depth", "n_words").agg(
        min_conv_id, *sums
    )
    return nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def build_conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct conversation prefix in ``turns`` (conv_id, turn, role, text).

    A node's members are the conversations that share its prefix. Nodes are keyed by ``depth`` in turns and
    ``conv_id``, the minimum member ID; the root has depth 0 and a null ``parent_conv_id``. ``n_convs`` and
    ``n_children`` count a node's members and children, and ``n_words`` the words in its last turn. Over its
    subtree, including the node itself, ``n_leaves`` counts the leaves and ``saved_tokens`` the words saved by
    prefix sharing. ``n_ends`` counts the members that end at the node, and ``ends_sha256`` is the hex digest
    of their IDs, sorted ascending and comma-separated.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by digest, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` and extra columns are ignored. Each
    ``conv_id`` in ``conversations`` is a member even if it has no turns. With no conversations at all, the
    result is empty and has no root. Each conversation must fit in a single row, at 20 bytes per turn.
    """
    paths, (total_weight,) = materialize_with_metrics(
        _build_paths(turns, conversations), "paths", F.sum(_path_weight())
    )
    splitters = _compute_splitters(paths, total_weight or 1)
    skeleton = turns.sparkSession.sparkContext.broadcast(splitters)
    assigned = paths.select(_assign_shard(skeleton).alias("shard"), "path", "conv_id")
    shards = assigned.repartitionById(len(splitters), "shard").sortWithinPartitions(
        "path", "conv_id"
    )
    scan = partial(_scan_shards, skeleton=skeleton)
    scanned = materialize(
        shards.mapInArrow(scan, from_arrow_schema(_NODES)), "trie-nodes"
    )

    partials = scanned.where(isnotnull("node"))
    parents = partials.groupBy(col("node").alias("parent_node")).agg(
        F.min("conv_id").alias("least")
    )
    nodes = union_all([scanned.where(isnull("node")), _merge_partial_nodes(partials)])
    return nodes.join(broadcast(parents), "parent_node", "left").select(
        "conv_id",
        "depth",
        coalesce("parent_conv_id", "least").alias("parent_conv_id"),
        *_SUMS,
        "ends_sha256",
        "n_ends",
        "n_words",
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of the last turn to each node of ``build_conversation_trie(turns)``.

    Together, the nodes then store every shared prefix once, and a path can be reconstructed by following
    ``parent_conv_id`` to the previous depth. Both columns are null for the root, and empty where the turn's
    value was null. They overwrite columns with the same names. Other node columns are preserved, and other
    turn columns are ignored.
    """
    coalesced = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    entries = turns.dropna(subset="conv_id").select(
        col("conv_id").cast("long"), _encode_turn(), *coalesced
    )
    depth = (
        row_number().over(Window.partitionBy("conv_id").orderBy("entry")).cast("long")
    )
    numbered = entries.select("conv_id", depth.alias("depth"), "role", "text")
    return nodes.drop("role", "text").join(numbered, ["conv_id", "depth"], "left")
