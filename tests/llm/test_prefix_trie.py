"""Test the conversation trie against a brute-force enumeration of prefixes. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.support import make_df, normalize_rows, collect_rows
from tillroll.llm import prefix_trie
from tillroll.llm.prefix_trie import build_conversation_trie, with_last_turns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(conversations):
    """Yield the expected trie nodes for a mapping of conversation ids to lists of (role, text) pairs."""
    ids_by_node = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    word_counts = {
        node: len(node[-1][1].encode().split()) if node else 0 for node in ids_by_node
    }
    child_counts = Counter(node[:-1] for node in ids_by_node if node)
    leaf_counts = Counter()
    words_saved = Counter()
    for node, ids in ids_by_node.items():
        for prefix in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[prefix] += not child_counts[node]
            words_saved[prefix] += (len(ids) - 1) * word_counts[node]
    for node, ids in ids_by_node.items():
        terminal_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        ]
        parent_id = min(ids_by_node[node[:-1]]) if node else None
        counts = len(ids), child_counts[node], leaf_counts[node], words_saved[node]
        yield min(ids), len(node), parent_id, *counts, digest(terminal_ids), len(
            terminal_ids
        ), word_counts[node]


def make_conversations():
    """Build conversations from a few distinct turns to force branching; a third are identical, one is long."""
    rng = random.Random(2)
    turns = [
        ("user", "hello there"),
        ("bot", "hello there"),
        ("user", ""),
        ("", "a\x0bb c"),
        ("u", "ser"),
    ]
    ids = rng.sample(range(-50, 20_000), 900)
    conversations = {
        conv_id: rng.choices(turns, k=rng.randint(0, 6)) for conv_id in ids
    }
    conversations |= dict.fromkeys(ids[::3], turns[:3])
    return conversations | {
        2**63 - 1: turns * 40,
        -(2**63): [("user", "word " * 50_000)],
    }


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"SHARD_TURNS": 100, "SAMPLES_PER_SHARD": 2},
        {"SHARD_TURNS": 200, "SKELETON_TURNS": 40},
    ],
    ids=["few shards", "many shards", "shortened splitters"],
)
def test_nodes_match_reference_regardless_of_sharding(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(prefix_trie, name, value)
    conversations = make_conversations()
    rows = [
        (n, 3 * index, *turn)
        for n, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    turns = make_df(spark, rows[::-1], TURNS_SCHEMA).repartition(3)
    actual = build_conversation_trie(
        turns, make_df(spark, zip(conversations), "conv_id long")
    )
    assert collect_rows(actual) == normalize_rows(reference_trie(conversations))


def test_trie_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (7, 5, "bot", None),
        (7, None, None, "a b"),
        (3, 0, "", "a b"),
        *[(9, 1, "", "a b")] * 2,
    ]
    colliding_columns = dict.fromkeys(
        ["path", "entry", "depth", "shard", "node"], lit("mine")
    )
    turns = make_df(
        spark, [*rows, (None, 0, "user", "lost")], TURNS_SCHEMA
    ).withColumns(colliding_columns)
    assert collect_rows(build_conversation_trie(turns)) == [
        (3, 0, None, 3, 1, 2, 4, digest([]), 0, 0),
        (3, 1, 3, 3, 2, 2, 4, digest([3]), 1, 2),
        (7, 2, 3, 1, 0, 1, 0, digest([7]), 1, 0),
        (9, 2, 3, 1, 0, 1, 0, digest([9]), 1, 2),
    ]


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "one"),
        (1, 0, "user", "other"),
        (2, 0, "user", "other"),
        (2, 0, "user", "one"),
    ]
    nodes = build_conversation_trie(make_df(spark, rows, TURNS_SCHEMA))
    assert collect_rows(nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_has_no_root_node(spark):
    nodes = build_conversation_trie(make_df(spark, [], TURNS_SCHEMA))
    assert (
        collect_rows(nodes)
        == collect_rows(with_last_turns(nodes, make_df(spark, [], TURNS_SCHEMA)))
        == []
    )


def reconstruct_paths(nodes):
    """Yield each node's path of turns from the root and the number of conversations that end at it."""
    paths = {}
    for node in sorted(nodes.collect(), key=lambda node: node.depth):
        path = (
            (*paths[node.parent_conv_id, node.depth - 1], (node.role, node.text))
            if node.depth
            else ()
        )
        paths[node.conv_id, node.depth] = path
        yield path, node.n_ends


def test_nodes_with_last_turns_reconstruct_all_conversations(spark):
    conversations = {n: turns for n, turns in make_conversations().items() if turns}
    rows = [
        (n, 3 * index, *turn)
        for n, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    turns = make_df(spark, rows[::-1], TURNS_SCHEMA)
    paths = list(
        reconstruct_paths(with_last_turns(build_conversation_trie(turns), turns))
    )
    assert len(dict(paths)) == len(paths) < len(rows) / 2
    assert Counter(dict(paths)) == Counter(map(tuple, conversations.values()))


def test_last_turns_match_trie_with_nulls_ties_and_column_name_collisions(spark):
    rows = [
        (1, None, None, None),
        *((1, 0, "user", "word " * num_words) for num_words in (3, 1, 2, 2, 4)),
    ]
    colliding_columns = dict.fromkeys(["entry", "depth", "n_words"], lit("mine"))
    turns = make_df(
        spark, [*rows, (None, 0, "user", "lost")], TURNS_SCHEMA
    ).withColumns(colliding_columns)
    nodes = with_last_turns(
        build_conversation_trie(turns).withColumn("text", lit("mine")), turns
    )
    root, first, *tied = (
        nodes.orderBy("depth").select("role", "text", "n_words").collect()
    )
    assert (root, first) == ((None, None, 0), ("", "", 0)) and len(tied) == 5
    assert all(node.text == "word " * node.n_words for node in tied)


def test_identical_conversations_are_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 500)
    turns = spark.range(4000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    starts = [
        splitter.conv_id
        for splitter in prefix_trie._compute_splitters(
            prefix_trie._build_paths(turns, None), 8000
        )
    ]
    assert (
        max(end - max(start, 0) for start, end in zip(starts, [*starts[1:], 4000]))
        < 600
    )
