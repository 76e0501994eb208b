"""Runs of repeated words against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import periodic


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of at least 6 words and 4 periods, by its smallest period."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = period
        while i < n:
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            shorter = (all(words[k] == words[k - p] for k in range(start + p, i)) for p in range(1, period))
            if i - start >= max(6, 4 * period) and not any(shorter):
                found.append((start, i - start, period))
            i += 1
    return sorted(found)


def sequences(n: int, seed: int):
    pick = random.Random(seed)
    for _ in range(n):
        words: list[int] = []
        kinds = pick.choice([1, 2, 2, 3, 5])
        for _ in range(pick.randint(0, 5)):
            unit = [pick.randrange(kinds) for _ in range(pick.randint(1, 9))]
            words += (unit * pick.randint(1, 9))[: pick.randint(0, 70)]
        yield words


def test_runs_equal_brute_force():
    for words in sequences(1500, 1):
        catcher = periodic.SquareCatcher()
        catcher.append(np.array(words, np.uint64))
        assert catcher.runs() == brute_force(words), words


def test_words_may_come_in_any_parts():
    pick = random.Random(2)
    for words in sequences(500, 3):
        catcher, at = periodic.SquareCatcher(), 0
        while at < len(words):
            size = pick.randint(1, pick.choice([1, 3, 20]))
            catcher.append(np.array(words[at : at + size], np.uint64))
            at += size
            assert catcher.runs() == brute_force(words[:at])


def test_long_periods_and_long_texts():
    pick = np.random.default_rng(5)
    unit = pick.integers(0, 9, 3001)
    words = np.concatenate([pick.integers(0, 9, 1234), np.tile(unit, 5)[:-7]])
    words[1233] = (words[1233 + 3001] + 1) % 9  # so that the run can't begin earlier
    catcher = periodic.SquareCatcher()
    catcher.append(words)
    assert [r for r in catcher.runs() if r[2] > 100] == [(1234, 5 * 3001 - 7, 3001)]
    same = periodic.SquareCatcher()
    same.append(np.zeros(1_000_000, np.uint64))
    assert same.runs() == [(0, 1_000_000, 1)]
    with pytest.raises(ValueError):
        same.runs(least_times=3)


def test_collapsing_documents(spark):
    rows = [(1, "so on and on and on and on and on it\tgoes"), (1, "ha " * 6), (None, None), (2, ""), (3, "é x \x0b b"), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("runs", F.lit(0))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.find_runs(docs).collect()]
    assert found[0] == (1, 12, [(1, 9, 2)], "so on and it goes")
    assert found[1] == (1, 6, [(0, 6, 1)], "ha")
    assert found[2:] == [(None, 0, [], ""), (2, 0, [], ""), (3, 2, [], "é x b"), (3, 0, [], "")]
    assert periodic.find_runs(docs.limit(0)).collect() == []
