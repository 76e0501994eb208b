"""What conversations have in common from their first turn on: every shared beginning, and what sharing it saves.

Conversations form a trie: a node is a distinct sequence of first turns. Nodes that very many conversations pass
are few; they and the root are the trie's upper part. Below it, each part of the trie is small enough
for one task, which packs it into a double array and walks all its conversations through it. The sums of these
parts are then merged upwards through the upper part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.session import expansion_partitions, run_dir

#: A beginning is in the upper part from this many conversations on, and from this share of all turns on. The
#: share bounds the upper part, which the driver and every task hold, to 200,000 nodes.
CROWD = 500
CROWD_SHARE = 1 / 200_000
#: Turns in one double array, but for the last part that is added to it.
PACKED_TURNS = 500_000
ROOT = b""

NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
STEPS = "conv_id long, turns array<binary>, paths array<binary>, words array<long>"


def gather(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role and text, in order) of a table with a row for each turn.

    Turns are ordered by ``turn``, nulls first, then by role and text. Null roles and texts become empty. Repeated rows
    are repeated turns. Other columns are ignored.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)), *text)))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class DoubleArrayTrie:
    """A trie over sequences of small numbers, in two arrays.

    From state ``s``, number ``c`` leads to state ``t = base[s] + c`` if ``check[t] == s``. State 0 is the root.
    """

    def __init__(self, sequences: list[tuple[int, ...]]):
        ordered = sorted(set(sequences))
        self.base, self.check = [0], [0]
        #: All states, each after the one it follows.
        self.states = [0]
        self._free = 1
        waiting = [(0, 0, len(ordered), 0)]
        while waiting:
            state, low, high, depth = waiting.pop()
            if low < high and len(ordered[low]) == depth:
                low += 1  # the sequence that ends here
            groups: list[tuple[int, int]] = []
            for i in range(low, high):
                if not groups or ordered[i][depth] != groups[-1][0]:
                    groups.append((ordered[i][depth], i))
            if not groups:
                continue
            self.base[state] = base = self._room([c for c, _ in groups])
            for (c, start), end in zip(groups, [*(start for _, start in groups[1:]), high], strict=True):
                self.check[base + c] = state
                self.states.append(base + c)
                waiting.append((base + c, start, end, depth + 1))

    def _room(self, numbers: list[int]) -> int:
        """The first base that puts all numbers on free places."""
        while self._free < len(self.check) and self.check[self._free] >= 0:
            self._free += 1
        first, check = self._free, self.check
        while True:
            base = first - numbers[0]
            if all(base + c >= len(check) or check[base + c] < 0 for c in numbers):
                missing = base + numbers[-1] + 1 - len(check)
                check.extend([-1] * missing)
                self.base.extend([0] * missing)
                return base
            first += 1

    def walk(self, sequence: tuple[int, ...]) -> list[int]:
        """The states along ``sequence``, as far as the trie has it."""
        state, passed = 0, []
        for c in sequence:
            place = self.base[state] + c
            if not 0 < place < len(self.check) or self.check[place] != state:
                break
            state = place
            passed.append(state)
        return passed


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each turn and of each beginning, and the words in each turn's text."""
    for batch in batches:
        found: list[tuple] = []
        for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"], strict=True):
            own, paths, words, path = [], [], [], ROOT
            for turn in turns.as_py() or []:
                role, text = ((turn[c] or "").encode() for c in ("role", "text"))
                own.append(md5(len(role).to_bytes(8, "little") + role + text).digest())
                path = md5(path + own[-1]).digest()
                paths.append(path)
                words.append(len(text.split()))
            found.append((conv_id, own, paths, words))
        kinds = [pa.int64(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64())]
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "paths", "words"])


def build(conversations: DataFrame, crowd: int = CROWD, packed_turns: int = PACKED_TURNS) -> tuple[DataFrame, DataFrame]:
    """All nodes of the conversations' trie, and the node at which each conversation ends.

    ``conversations`` has one row for each ``conv_id``, with ``turns``, an array of structs with ``role`` and ``text``;
    null counts as empty, also a conversation without turns. Its other columns are ignored.

    The first table has for each node: ``node`` (a hash of its turns; empty for the root), ``depth`` (their number),
    ``conv_id`` (the smallest among the conversations that start so) and ``parent_conv_id`` (its parent's), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree) and ``saved_tokens``: words that needn't be
    processed again if each shared text of the subtree is processed once. The second has ``conv_id`` and ``node``.
    Without conversations both are empty.
    """
    spark, path = conversations.sparkSession, run_dir(conversations.sparkSession, "prefix-trie")
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    rows.mapInArrow(_steps, STEPS).write.parquet(f"{path}/steps")
    steps = spark.read.parquet(f"{path}/steps")
    ends = steps.select("conv_id", F.coalesce(F.try_element_at("paths", F.lit(-1)), F.lit(ROOT)).alias("node"))

    upper = _upper_part(steps, crowd)
    if not upper:
        return spark.createDataFrame([], f"node binary, {NODE}"), ends
    above = {node: found["conv_id"] for node, found in upper.items()}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut off what lies in the upper part; ``top`` is the first node below it."""
        for batch in batches:
            parts = []
            for row in batch.to_pylist():
                depth = next((i for i, node in enumerate(row["paths"]) if node not in above), None)
                if depth is not None:
                    over = row["paths"][depth - 1] if depth else ROOT
                    parts.append((row["paths"][depth], over, depth, row["conv_id"], *(row[c][depth:] for c in ("turns", "paths", "words"))))
            columns = [pa.array([part[i] for part in parts], kind) for i, kind in enumerate(PART_TYPES)]
            yield pa.RecordBatch.from_arrays(columns, PART_NAMES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_turns = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if n_turns >= packed_turns and row["top"] != held[-1]["top"]:
                    yield _nodes(held, above)
                    held, n_turns = [], 0
                held.append(row)
                n_turns += len(row["turns"])
        if held:
            yield _nodes(held, above)

    parts = steps.mapInArrow(split, PART).repartition(expansion_partitions(spark), "top").sortWithinPartitions("top")
    parts.mapInArrow(pack, f"node binary, {NODE}, above binary").write.parquet(f"{path}/nodes")
    lower = spark.read.parquet(f"{path}/nodes")
    # One row for each upper node at most.
    sums = lower.filter("above is not null").groupBy("above").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens"))
    top = spark.createDataFrame(_merge_upwards(upper, sums.collect()), f"node binary, {NODE}")
    return lower.drop("above").unionAll(top), ends


PART = "top binary, over binary, depth long, conv_id long, turns array<binary>, paths array<binary>, words array<long>"
PART_NAMES = [column.split()[0] for column in PART.split(", ")]
PART_TYPES = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64())]


def _upper_part(steps: DataFrame, crowd: int) -> dict[bytes, dict]:
    """The root and all nodes that very many conversations pass, with what is known of each."""
    n_convs, smallest, n_turns = steps.agg(F.count("*"), F.min("conv_id"), F.sum(F.size("paths"))).first()
    if not n_convs:
        return {}
    parents = F.concat(F.array(F.lit(ROOT)), "paths")
    at = F.arrays_zip(F.col("paths").alias("node"), parents.alias("parent"), F.col("words").alias("words"))
    each = steps.select("conv_id", F.posexplode(at).alias("depth", "at")).filter("at.node is not null")
    counted = each.groupBy("at.node").agg(
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.first("at.parent").alias("parent"),
        F.first("at.words").alias("words"),
        (F.first("depth") + 1).alias("depth"),
    )
    crowded = counted.filter(F.col("n_convs") >= max(crowd, n_turns * CROWD_SHARE))
    root = {"n_convs": n_convs, "conv_id": smallest, "parent": None, "words": 0, "depth": 0}
    return {ROOT: root} | {bytes(row["node"]): row.asDict() for row in crowded.collect()}


def _nodes(rows: list[dict], above: dict[bytes, int]) -> pa.RecordBatch:
    """The nodes of some whole parts of the trie, from one double array over their dense turn numbers."""
    numbers: dict[bytes, int] = {}

    def number(turn: bytes) -> int:
        return numbers.setdefault(turn, len(numbers))

    # A part's first node is told apart by its whole path, so parts below different nodes share the array.
    sequences = [(number(row["top"]), *map(number, row["turns"][1:])) for row in rows]
    trie = DoubleArrayTrie(sequences)
    found: dict[int, dict] = {}
    for row, sequence in zip(rows, sequences, strict=True):
        for i, state in enumerate(trie.walk(sequence)):
            node = found.get(state)
            if node is None:
                over = row["over"] if i == 0 else None
                node = {"node": row["paths"][i], "depth": row["depth"] + i + 1, "conv_id": row["conv_id"], "n_convs": 0}
                found[state] = node | {"words": row["words"][i], "above": over, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
                node = found[state]
            node["n_convs"] += 1
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
    for state in reversed(trie.states[1:]):  # children before parents
        node, parent = found[state], found.get(trie.check[state])
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["parent_conv_id"] = parent["conv_id"] if parent else above[node["above"]]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    names = ["node", *(column.split()[0] for column in NODE.split(", ")), "above"]
    kinds = [pa.binary(), *[pa.int64()] * (len(names) - 2), pa.binary()]
    columns = [pa.array([node[name] for node in found.values()], kind) for name, kind in zip(names, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)


def _merge_upwards(upper: dict[bytes, dict], sums: list) -> list[tuple]:
    """Rows of the upper part, once the sums of all parts below are known."""
    for node in upper.values():
        node |= {"n_children": 0, "n_leaves": 0, "saved_tokens": 0}
    for over, n_children, n_leaves, saved in sums:
        upper[bytes(over)] |= {"n_children": n_children, "n_leaves": n_leaves, "saved_tokens": saved}
    rows = []
    for key, node in sorted(upper.items(), key=lambda item: -item[1]["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        parent = upper[bytes(node["parent"])] if key != ROOT else None
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
        values = {**node, "parent_conv_id": parent and parent["conv_id"]}
        rows.append((key, *(values[column.split()[0]] for column in NODE.split(", "))))
    return rows


def ends_digest(ends: DataFrame, block: int = 4096) -> DataFrame:
    """``node`` and ``ends_sha256``: a hash of the ids of the conversations that end there, ascending, comma-joined.

    Ids are joined in blocks first, so the task that hashes a node at which very many conversations end reads
    few rows, and holds one at a time.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / block).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        node, running, done = None, None, []
        for batch in batches:
            for key, text in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if key == node:
                    running.update(b"," + text.encode())
                    continue
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = key, sha256(text.encode())
            yield _pairs(done)
            done = []
        if node is not None:
            yield _pairs([(node, running.hexdigest())])

    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def _pairs(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.binary(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])
