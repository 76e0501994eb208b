"""Item similarity against reference SQL, NumPy, and small hand-made ratings."""

from __future__ import annotations

import numpy as np
import pytest


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int, rated_at bigint")


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("Exchange ")[1].split(", [plan_id")[0] for line in plan.splitlines() if "Exchange " in line]


def _shuffled_bytes(df):
    """Bytes that the shuffles of a query that has run wrote."""

    def total(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().apply("shuffleBytesWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(total(node.children().apply(i)) for i in range(node.children().size()))

    return total(df._jdf.queryExecution().executedPlan())


def test_long_lists_are_summed_in_pieces(monkeypatch):
    import pyarrow as pa

    from corvid.functions import packed

    def entries(items):
        return [{"item_id": i, "n": 1 + i % 2, "s": i - 3, "q": (i - 3) ** 2} for i in items]

    entry = pa.struct([(name, pa.int64()) for name in ("item_id", "n", "s", "q")])
    a = pa.array([entries(range(first, 9)) for first in range(5)], pa.list_(entry))
    lists = packed.packed.func(a, a).to_pylist()
    # Item 4 with the larger items of each list.
    later = [x["own"][4 - i] + x["rest"][x["start"][4 - i] :] for i, x in enumerate(lists)]
    whole, parts = [], []
    for size, found in [(1 << 20, whole), (1, parts)]:
        monkeypatch.setattr(packed, "CHUNK_BYTES", size)
        found += [x.tolist() for x in packed.pair_sums.func(pa.array([4] * 5), pa.array(later))]
    assert whole == parts
    assert whole[:3] == [[5, 6, 7, 8], [10, 5, 10, 5], [10, 15, 20, 25]]
