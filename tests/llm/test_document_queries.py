"""The document queries' columns against plain Python, on a small table with odd rows.

Names, addresses and numbers in the texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from corvid.llm import queries
from tests.llm.test_text_operators import ids_of, prose

PASSAGE = prose(900, 90)
TEXTS = {
    i: text
    for i, text in enumerate(
        [
            None,
            "",
            " \n\t ",
            "½ é😀 ñ",
            "a<|endoftext|>b",
            "é😀 x@y.example, 10.0.0.256 and 10.0.0.25; call +49 (30) 1234-5678 or 4111 1111 1111 1111 or 4111 1111 1111 1112.",
            f"{prose(1)}\n{PASSAGE}\n{prose(2)}",
            f"{PASSAGE}\n{PASSAGE}",
            "one two three four five six one two three four five six\n# $\n# $\n\n",
            "z" * 3000,
            *[prose(i, 20 + 11 * i) for i in range(3, 40)],
        ],
        start=5,
    )
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, text, "en", 7) for i, text in TEXTS.items()]
    random.Random(4).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, spans int").write.parquet(f"{path}/documents.parquet")
    return path


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_quality_counts(spark, folder):
    for row in queries.document_quality(spark, folder).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_token_file_rows(spark, folder, tokenizer):
    wanted, start = [], 0
    for i, text in TEXTS.items():
        ids = ids_of(tokenizer, text, 2)
        wanted.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file_documents(spark, folder).collect())) == wanted


def test_packed_pieces_tile_documents_and_sequences(spark, folder, tokenizer):
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        ids = ids_of(tokenizer, TEXTS[row.doc_id], 0)
        assert row.doc_tokens == len(ids)
        assert row.ids_crc32 == crc(ids[row.start : row.start + row.length])
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.start, row.length))
    assert set(documents) == set(TEXTS)
    for pieces in [*sequences.values(), *documents.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at and length > 0
            at += length
    assert all(sum(length for _, length in pieces) <= 1024 for pieces in sequences.values())
    assert all(sum(n for _, n in pieces) == len(ids_of(tokenizer, TEXTS[i], 0)) for i, pieces in documents.items())


def test_texts_without_repeats(spark, folder):
    encoded = {i: (text or "").encode() for i, text in TEXTS.items()}
    seen = Counter(t[k : k + 400] for t in encoded.values() for k in range(len(t) - 399))
    removed = 0
    for row in queries.texts_without_repeats(spark, folder).collect():
        text = encoded[row.doc_id]
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k + 1 : k + 401] = True
        kept = bytes(b for b, out in zip(text, gone[1:]) if not out)
        runs = int((gone[1:] & ~gone[:-1]).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), runs)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
        removed += row.n_removed
    assert removed >= 3000 + 3 * len(PASSAGE)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_columns(spark, folder):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    total = Counter()
    for row in queries.personal_data(spark, folder).collect():
        spans = []
        for place, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, TEXTS[row.doc_id] or ""):
                digits = re.sub("[^0-9]", "", m[0])
                valid = {
                    "email": True,
                    "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits),
                    "phone": 10 <= len(digits) <= 15,
                }
                if valid[kind]:
                    spans.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
                    total[kind] += 1
        text = ",".join(name for _, _, name in sorted(spans))
        counts = Counter(place for _, place, _ in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in range(4))
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert set(filter(None, text.split(","))) <= set(row.spans.split(","))
    assert total == {"email": 1, "ip": 1, "card": 1, "phone": 1}
