"""The conversation trie against plain dictionaries. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corvid.llm import prefix_trie


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
        parent = min(members[node[:-1]]) if node else None
        shape = (len(node), min(members[node]), parent, len(members[node]), len(children[node]), leaves[node], saved[node])
        rows.append((*shape, hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("crowd, packed_turns", [(500, 500_000), (3, 10), (1, 1)])
def test_nodes_equal_brute_force(spark, crowd, packed_turns):
    pick = random.Random(crowd)
    says = [("user", "hello there"), ("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "a b c")]
    chats = {5 * i: [pick.choice(says) for _ in range(pick.choice([0, 1, 2, 3, 3, 6]))] for i in range(400)}
    chats |= {5 * i + 1: [says[0], says[3], says[2]] for i in range(200)}
    rows = [(i, chat or None, 1) for i, chat in chats.items()]
    df = spark.createDataFrame(rows, "conv_id int, turns array<struct<role: string, text: string>>, node int")
    nodes, ends = prefix_trie.build(df, crowd, packed_turns)
    digests = prefix_trie.ends_digest(ends, block=64)
    none = F.sha2(F.lit("").cast("binary"), 256)
    found = nodes.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("node")
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(chats)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    nodes, ends = prefix_trie.build(empty)
    assert nodes.collect() == ends.collect() == prefix_trie.ends_digest(ends).collect() == []


def test_gathering_orders_turns(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 0, "a", None), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, 0, "é", "z")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit(1))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather(df).collect()}
    assert found == {1: [("", "first"), ("a", ""), ("a", "y"), ("a", "y"), ("b", "x")], 2: [("é", "z")]}


def test_double_array_holds_exactly_its_sequences():
    pick = random.Random(1)
    own = {tuple(pick.randrange(30) for _ in range(pick.randint(0, 5))) for _ in range(800)}
    trie, starts = prefix_trie.DoubleArrayTrie(list(own)), {s[:i] for s in own for i in range(len(s) + 1)}
    assert len(trie.states) == len(starts)
    for sequence in [*own, *(tuple(pick.randrange(31) for _ in range(4)) for _ in range(2000))]:
        assert len(trie.walk(sequence)) == max(i for i in range(len(sequence) + 1) if sequence[:i] in starts)
