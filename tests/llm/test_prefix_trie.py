"""Tests for the prefix trie against a reference that enumerates every prefix. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from cellwear.llm.perfect_hash import ABSENT, PerfectHash
from cellwear.llm.prefix_trie import TrieSettings, build_prefix_trie
from cellwear.operators.ordered import MAX_GROUP_ROWS_OPTION
from tests.llm.corpus import generate_prose, with_extra_columns
from tests.support import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_expected_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        num_leaves = sum(path not in parents for path in subtree)
        tokens_saved = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode().split())
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                parents.count(prefix),
                num_leaves,
                tokens_saved,
                digest,
            )
        )
    return sorted(nodes)


def collect_trie_nodes(trie):
    return sorted(map(tuple, trie.nodes_with_ending_digests().drop("node").collect()))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    long_text = generate_prose(20_000, "long")
    turns = [
        ("user", "hi  there\n"),
        ("use", "rhi  there\n"),
        ("user", "no break"),
        (None, ""),
        ("", None),
    ]
    random_convs = {
        conv_id: rng.choices(turns, k=rng.randint(0, 6)) for conv_id in range(-20, 60)
    }
    duplicate_convs = {
        conv_id * 9_001: turns[:3] for conv_id in range(-25, 25) if conv_id
    }
    deep_convs = {
        100 + fork_depth: [turns[0]] * fork_depth + [turns[1]] * (40 - fork_depth)
        for fork_depth in (7, 8, 9, 23, 40)
    }
    long_text_convs = {
        200 + i: [("user", long_text + suffix)] for i, suffix in enumerate("aab")
    }
    return (
        random_convs
        | duplicate_convs
        | deep_convs
        | long_text_convs
        | {300: deep_convs[123], 301: deep_convs[140][:12]}
    )


@pytest.mark.parametrize(
    ("settings", "group_rows"), [(TrieSettings(), 1000), (TrieSettings(60, 4), 10)]
)
def test_trie_matches_reference_regardless_of_sharding(
    spark, conversations, session_options, settings, group_rows
):
    rows = [
        (conv_id, 3 * pos - 9 if pos else None, *turn)
        for conv_id, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    turns = with_extra_columns(
        make_df(spark, [*rows[::-1], (None, 0, "user", "lost")], TURNS_SCHEMA),
        "depth",
        "node",
        "place",
    )
    conv_ids = make_df(
        spark, [(conv_id,) for conv_id in [*conversations, None]], "conv_id long"
    )

    with session_options(
        {
            MAX_GROUP_ROWS_OPTION: str(group_rows),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    ):
        assert collect_trie_nodes(
            build_prefix_trie(turns, conv_ids, settings)
        ) == build_expected_nodes(conversations)


def test_orders_tied_turns_deterministically_and_keeps_duplicate_rows(spark):
    rows = [(1, 0, "user", text) for text in "aba"] + [
        (2, 0, "user", text) for text in "baa"
    ]

    nodes = collect_trie_nodes(build_prefix_trie(make_df(spark, rows, TURNS_SCHEMA)))

    assert nodes == build_expected_nodes(
        dict.fromkeys([1, 2], [("user", text) for text in "aab"])
    )


def test_empty_input_produces_no_nodes(spark):
    assert collect_trie_nodes(build_prefix_trie(make_df(spark, [], TURNS_SCHEMA))) == []


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    digests = [i.to_bytes(16, "big") for i in range(2 * count + 5)]
    known_keys, unknown_keys = (
        pa.chunked_array([chunk, chunk], pa.binary())
        for chunk in (digests[:count], digests[count:])
    )

    table = PerfectHash(known_keys)

    assert (
        sorted(table.slots(known_keys)) == sorted([*range(count)] * 2)
        and len(table) == count
    )
    assert set(table.slots(unknown_keys)) == {ABSENT}
