"""The secret scanner against plain Python, and its models on samples held out from them.

All passwords, keys and identifiers here are made up for the tests or come from Python's own library.
"""

from __future__ import annotations

import argparse
import ast
import base64
import hashlib
import inspect
import logging
import random
import re
import subprocess
import tarfile

import pytest
from pyspark.sql import functions as F

from corvid.llm import queries, secrets
from corvid.llm.spans import span_text
from corvid.session import cut_lineage, run_dir

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def base_spans(text: str) -> list[tuple[int, str, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(a, secrets.KINDS[kind], b) for a, kind, b in sorted(found)]


def identifiers() -> list[str]:
    """Long names from Python's own library."""
    names = {n for module in (argparse, ast, inspect, logging, re, subprocess, tarfile) for n in re.findall(r"\w{12,}", inspect.getsource(module))}
    return sorted(n for n in names if n.isascii() and not re.fullmatch("[0-9a-f]+", n))


def random_keys(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [base64.b64encode(pick.randbytes(pick.randint(15, 40))).decode() for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(name, False) for name in identifiers()[::2]] + [(key, True) for key in random_keys(500, 1)]
    return cut_lineage(secrets.fit(spark.createDataFrame(rows, "value string, secret boolean")))


def texts() -> list[str | None]:
    pick = random.Random(4)
    parts = ["password", "Secret", "api_key", "apiKEY", "token", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "dead", "beef01"]
    parts += ["x", ".", "é", "😀", "abcdef0123456789", "\n", "K", "-", "changeme12345"]
    made = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 30))) for _ in range(300)]
    return [None, "", " ", "AKIA" * 3000, "a" * 50_000, "token=secret:abcdefghijklmnop", *made]


def test_patterns_equal_plain_python(spark):
    """Also with nulls, repeated rows, no id, and other columns named like the scanner's own."""
    own = texts()
    rows = [(i, t, "b") for i, t in enumerate(own)] + [(5, own[5], "b"), (None, "passwd: 123456789012", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string").withColumn("spans", F.lit(1))
    folder = run_dir(spark, "secret-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = queries.secrets_in_documents(spark, folder).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = base_spans(own[row.doc_id] or "") if row.doc_id is not None else [(0, "assign", 20)]
        joined = ",".join(f"{kind}:{a}:{b}" for a, kind, b in expected)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), own[row.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [[k for _, k, _ in expected].count(k) for k in secrets.KINDS[:3]]
        assert ",".join(s for s in row.spans.split(",") if not s.startswith("random")) == joined
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    assert queries.secrets_in_documents(spark, f"{folder}/none").count() == 0


def test_models_tell_held_out_keys_from_identifiers(spark, model):
    names, keys = [n for n in identifiers()[1::2] if len(n) >= 16], random_keys(500, 2)
    rows = [(i, f"see {value} here") for i, value in enumerate(names + keys)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string"), model)
    caught = {r.doc_id for r in found.select("doc_id", span_text(F.col("spans"), secrets.KINDS).alias("s")).collect() if r.s}
    assert len(names) > 100 and len([i for i in caught if i < len(names)]) <= 0.01 * len(names)
    assert len([i for i in caught if i >= len(names)]) >= 0.98 * len(keys)


def test_masking_hides_finds_only(spark, model):
    key = random_keys(1, 3)[0]
    rows = [(1, f"é use {key}, or token = abcdefabcdef123", 7), (2, None, 7), (3, "plain_configuration_name", 7), (3, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, bits int")
    masked = secrets.mask(docs, model)
    assert masked.columns == docs.columns
    assert [tuple(r) for r in masked.collect()] == [(1, "é use <SECRET>, or <SECRET>", 7), *rows[1:]]


def test_samples_are_labelled_by_the_patterns(spark):
    docs = spark.createDataFrame([("token=abcdefghijkl012 ordinary_long_name abcdefghijkl012",), (None,)], "text string")
    found = {r.value: r.secret for r in secrets.labelled_samples(docs, n_random=4).collect()}
    assert found.pop("ordinary_long_name") is False and found.pop("abcdefghijkl012") is True
    assert len(found) == 4 and all(found.values())
