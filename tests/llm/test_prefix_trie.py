"""Test the conversation prefix trie against a brute-force reference. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from callsieve.llm import prefix_trie
from callsieve.llm.prefix_trie import build_prefix_trie
from callsieve.llm.spilling import SpillingPriorityQueue
from tests.compare import assert_same_rows
from tests.rows import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def brute_force_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = {}
    for conv_id, turns in sorted(conversations.items()):
        normalized_turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(normalized_turns) + 1):
            members.setdefault(normalized_turns[:depth], []).append(conv_id)
    child_counts = {
        path: sum(len(other) > 0 and other[:-1] == path for other in members)
        for path in members
    }
    rows = []
    for path, ids in members.items():
        subtree = [other for other in members if other[: len(path)] == path]
        saved_bytes = sum(
            (len(members[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        n_leaves = sum(child_counts[other] == 0 for other in subtree)
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(path),
                parent,
                len(ids),
                child_counts[path],
                n_leaves,
                saved_bytes,
                digest,
            )
        )
    return rows


def test_queue_preserves_order_across_spills_and_removes_spill_files(tmp_path):
    rng, queue, pending = (
        random.Random(1),
        SpillingPriorityQueue(3000, str(tmp_path)),
        [],
    )
    for limit in (10, 10, 500, 1001):
        for _ in range(5000):
            pending.append((rng.randint(0, 1000), rng.randint(-(2**63), 2**63 - 1)))
            queue.push(pending[-1])
        assert list(queue.pop_below((limit,))) == sorted(
            entry for entry in pending if entry[0] < limit
        )
        pending = [entry for entry in pending if entry[0] >= limit]
    assert queue.runs_written > 5 and not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_width": 5, "queue_entries": 4}, {"stretch_turns": 2}],
    ids=["default", "spilling", "in stretches"],
)
def test_nodes_match_brute_force(spark, configure, limits):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(12)
    choices = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "grüß 🙂"),
        (None, None),
        ("", ""),
        ("us", "erhi"),
    ]
    transcripts = [
        rng.choices(choices, [8, 2, 2, 1, 1, 1], k=rng.randint(0, 6))
        for _ in range(250)
    ]
    long_transcript = [("user", str(i)) for i in range(120)]
    transcripts += (
        [choices[:3]] * 130
        + [long_transcript, long_transcript, long_transcript[:70] + choices]
        + [[("user", "x" * 1_200_000)]] * 2
    )
    conversations = dict(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-500, 2000), len(transcripts))],
            transcripts,
        )
    )
    rows = [
        (conv_id, 3 * position - 5 if position else None, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    conflicting_columns = dict.fromkeys(
        ["member", "depth", "digest", "tier", "shard"], F.lit("mine")
    )
    turns_df = (
        make_df(spark, [*rows, (None, 0, "user", "nobody's")], TURN_SCHEMA)
        .coalesce(3)
        .withColumns(conflicting_columns)
    )
    ids_df = make_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    ).coalesce(1)
    trie = build_prefix_trie(turns_df, ids_df, **limits)
    assert_same_rows(
        trie.with_end_digests().select(*COLUMNS).collect(),
        brute_force_trie(conversations),
    )
    expected_depths = {conv_id: len(turns) for conv_id, turns in conversations.items()}
    assert dict(trie.ends.select("member", "depth").collect()) == expected_depths


def test_long_conversation_is_split_across_partitions(
    spark, many_partitions, monkeypatch
):
    original_sweep = prefix_trie._sweep
    max_partition_sizes = []

    def sweep_spy(shards, queue_entries):
        max_partition_sizes.append(
            shards.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_sweep(shards, queue_entries)

    monkeypatch.setattr(prefix_trie, "_sweep", sweep_spy)
    # All rows share one turn number. Conversation 2 is a 2,500-turn prefix of the 40,000-turn conversation 1.
    turns_df = spark.range(42_500).selectExpr(
        "1 + id DIV 40000 AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    nodes_df = build_prefix_trie(turns_df, stretch_turns=500).nodes.select(
        *COLUMNS[:-1]
    )
    expected = [
        (
            1,
            depth,
            1 if depth else None,
            1 + (depth <= 2500),
            int(depth < 40_000),
            1,
            2 * max(2501 - (depth or 1), 0),
        )
        for depth in range(40_001)
    ]
    assert (
        sorted(map(tuple, nodes_df.collect())) == expected
        and max(max_partition_sizes) < 12_000
    )


def test_rows_with_tied_turn_numbers_are_kept_in_deterministic_order(spark):
    tied_turns = [(0, "b", "later"), (0, "a", "twice"), (0, "a", "twice")]
    rows = [(1, *row) for row in tied_turns] + [
        (2, *row) for row in reversed(tied_turns)
    ]
    nodes_df = (
        build_prefix_trie(make_df(spark, rows, TURN_SCHEMA))
        .with_end_digests()
        .select(*COLUMNS)
    )
    assert_same_rows(
        nodes_df.collect(),
        brute_force_trie(
            dict.fromkeys([1, 2], [("a", "twice")] * 2 + [("b", "later")])
        ),
    )


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_prefix_trie(make_df(spark, [], TURN_SCHEMA)).with_end_digests().collect()
        == []
    )
