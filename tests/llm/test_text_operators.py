"""Training-data operators against brute force, the tokenizers themselves and planted cases.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corvid.llm import components, contamination, encoder, huffman, language, licences, packing, privacy, quality
from corvid.llm import simhash, substrings, token_counts, token_files
from corvid.session import run_dir

WORDS = "stone river lamp winter paper garden seven quiet yellow market table sugar north little wagon ocean".split()


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "a", "er", "ing", "s"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    odd = [None, "", " \n ", "x", "é😀 ñ", "a" * 3000, prose(1), prose(1), "!! ## 12\t\tab cd\r\n<|endoftext|>"]
    return odd + [prose(i, 20 + 9 * i) for i in range(2, 30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Repeated rows, rows without an id, and other columns named like the operators' own."""
    rows = [(i, t, "en", 5) for i, t in enumerate(texts)] + [(None, "no id", None, None), (6, prose(1), "en", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, spans int")
    return df.withColumn("key", F.lit("k")).withColumn("kept", F.lit(0)).withColumn("n_chars", F.lit(1).cast("long"))


def ids_of(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_equals_tokenizer(tokenizer):
    pick, own = random.Random(3), encoder.TextEncoder(encoder.tokenizer_spec(), most_words=200)
    parts = ["a", "the", "'s", "1", ".", "!!", " ", "  ", "\n", "\t", "é", " ", " ", "\x1c", "<|endoftext|>", "한"]
    for _ in range(4000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        assert own.encode(text).tolist() == ids_of(tokenizer, text, 0)[:-1], repr(text)


def test_encoder_groups_and_cuts_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(encoder, "GROUP_CHARS", 10)
    texts = ["one two", None, "", "three\n\n\n  four. ", "Straße, " * 80_000, "one", "\n"]
    found = list(encoder.TextEncoder(encoder.tokenizer_spec()).encode_all(texts))
    assert [ids.tolist() for ids in found] == [ids_of(tokenizer, text, 0)[:-1] for text in texts]


def test_packing_holds_each_id_once(docs, texts, tokenizer):
    placed = packing.pack(docs.where("doc_id is not null and doc_id != 6"), window=64).toPandas()
    for doc_id, pieces in placed.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids_of(tokenizer, texts[doc_id], 0)
    sizes = placed.sort_values("offset").groupby("sequence_id").length.agg(list)
    assert all(sum(s) == 64 or sum(s) & (sum(s) - 1) == 0 for s in sizes)
    assert packing.pack(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs, texts, tokenizer):
    out = run_dir(spark, "token-test")
    token_files.write(docs, f"{out}/a", f"{out}/b")
    read = token_files.read(spark, f"{out}/a").toPandas().sort_values("start")
    assert len(read) == docs.count() and read.doc_id.isna().iloc[0]
    assert (read.start == (read.ids.str.len() // 4).cumsum().shift(fill_value=0)).all()
    for doc_id, ids in zip(read.doc_id[1:], read.ids[1:], strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(tokenizer, texts[int(doc_id)], 2)
    token_files.write(docs.limit(0), f"{out}/c", f"{out}/d")
    assert token_files.read(spark, f"{out}/c").count() == 0


@pytest.mark.parametrize("counts", [[1], [5, 0, 3], [0, 0], [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144]])
def test_huffman_codes_are_limited_and_reversible(counts):
    counts = np.array(counts)
    lengths = huffman.code_lengths(counts, 5)
    assert lengths.max() <= 5 and sum(2.0 ** -lengths[lengths > 0].astype(float)) <= 1
    used = np.flatnonzero(counts)
    values = np.random.default_rng(0).choice(used, 700) if len(used) else np.array([], int)
    data, points = huffman.encode(values, huffman.codes(lengths), lengths)
    assert (huffman.decode(data, points, len(values), huffman.decode_table(lengths)) == values).all()


def test_piece_counts_equal_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    pick = random.Random(5)
    for vocabulary in (token_counts.ranked_vocabulary(), {"a": -1.0, "b": -1.0, "ab": -2.0, "▁": -1.0, "▁a": -2.0, "aba": -3.0}):
        pieces = [("<unk>", min(vocabulary.values())), *vocabulary.items()]
        exact = Tokenizer(models.Unigram(pieces, 0, False))
        exact.pre_tokenizer = pre_tokenizers.Metaspace()
        counter = token_counts.PieceCounter(vocabulary)
        for _ in range(1500):
            text = "".join(pick.choice("aabb xé☃ñ") for _ in range(pick.randint(0, 25)))
            assert counter.count(text) == len(exact.encode(" ".join(text.split())).ids), repr(text)


def test_near_duplicates_equal_brute_force(docs):
    found = simhash.near_duplicates(docs).toPandas()
    assert len(found) == docs.count()
    bits = found.fingerprint.map(lambda h: int(h, 16)).to_numpy(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 2
    for _ in range(len(near)):
        near = near @ near
    ids = found.doc_id.fillna(np.inf).to_numpy()
    assert [ids[row].min() for row in near] == found.component_id.fillna(np.inf).tolist()


@pytest.mark.parametrize("paired", [32, 1])
def test_links_join_all_close_fingerprints(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    pick, prints = random.Random(1), set()
    for _ in range(30):
        value = pick.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for bit in pick.sample(range(64), pick.choice([1, 2, 2, 3])):
                value ^= 1 << bit
    values = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    for _ in range(8):
        near = near @ near
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    root = {r.node: r.root for r in components.connected_components(simhash.links(df)).collect()}
    own = [root.get(int(v), int(v)) for v in values.view(np.int64)]
    assert all((own[i] == own[j]) == near[i, j] for i in range(len(own)) for j in range(i))


@pytest.mark.parametrize("crowded", [5000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    pick = random.Random(5)
    base = ["".join(pick.choice("abcdé ") for _ in range(pick.randint(0, 200))) for _ in range(20)]
    rows = base + [b[: pick.randint(0, len(b))] + pick.choice(base)[pick.randint(0, 50) :] for b in base * 3]
    rows += ["a" * 200, "ab" * 80, "", None, base[3], base[3]]
    data = [(t or "").encode() for t in rows]
    counts = Counter(t[i : i + 40] for t in data for i in range(len(t) - 39))
    found = substrings.remove_repeats(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), 40)
    for row in found.collect():
        text, gone = data[row.doc_id], set()
        for i in range(len(text) - 39):
            if counts[text[i : i + 40]] > 1:
                gone.update(range(i, i + 40))
        assert row.kept == bytes(b for i, b in enumerate(text) if i not in gone)


def test_personal_data_equals_plain_patterns(spark):
    pick = random.Random(1)
    parts = ["a", "b.c", "@", "x@y.zz", "1", "255.", "1.2.3.4", "+49 ", "4111 1111 1111 1111", "-", " ", ".", "é😀", "+"]
    rows = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 20))) for _ in range(1500)] + [None, "1" * 100_000]
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for row in found.collect():
        plain = [m.span() for m in email.finditer(rows[row.doc_id] or "") if len(rows[row.doc_id]) < 9999]
        assert [(s.start, s.end) for s in row.spans if s.kind == 0] == plain


def test_revealing_words_are_hidden_and_clean_text_stays(spark):
    rows = ["Please call Zorblat at zor@mail.example now."] * 5 + [prose(i) for i in range(40)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r for r in privacy.mask(df).collect()}
    assert "Zorblat" not in masked[0].text and "<EMAIL>" in masked[0].text
    assert masked[0].n_chars == len(masked[0].text)
    assert all(masked[i].text == rows[i] for i in range(5, 45))


def test_revealing_words_are_hidden_in_the_whole_text(spark):
    """Names and addresses are made up for the test."""
    letters = [f"Dear Zorblat, {prose(i, 80)} Write to zor@mail.example now. {prose(50 + i, 300)} Zorblat's end" for i in range(5)]
    rows = letters + [prose(i) for i in range(100, 160)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r.text for r in privacy.mask(df).collect()}
    assert not any("Zorblat" in masked[i] for i in range(5))
    assert all("<EMAIL>" in masked[i] and "river" in masked[i] for i in range(5))
    assert all(masked[i] == rows[i] for i in range(5, 65))


def test_quality_keeps_prose_and_drops_junk(spark, docs):
    junk = [" ".join(w + "***" for w in prose(i).split()) for i in range(5)] + [prose(9).upper().replace(" ", "!! ")] * 2
    rows = [(i, t) for i, t in enumerate(junk + [prose(i) for i in range(60)] + ["one two three", None])]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == set(range(7, 67))
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(docs.limit(0)).count() == 0


def test_tables_and_texts_without_spaces_are_kept(spark):
    """One rule that speaks against much good text doesn't decide; junk that several rules see still goes."""
    pick = random.Random(5)
    tables = ["\n".join(f"{w} {pick.randint(100, 99999)} {pick.randint(100, 99999)}" for w in prose(i, 20).split()) for i in range(40)]
    # Random characters made up for the test, not real sentences.
    unspaced = [" ".join("".join(chr(pick.randint(0x4E00, 0x9000)) for _ in range(30)) + "。" for _ in range(12)) for _ in range(40)]
    junk = [" ".join(w + "***" for w in prose(i).split()) for i in range(9)] + [prose(i).replace(" ", " | ") for i in range(9)]
    good = [prose(i) for i in range(50)] + tables + unspaced
    df = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(df).collect()} == set(range(len(good)))


def test_words_are_scored_over_all_cuts():
    pieces, pick = ("▁", "a", "b", "ab", "▁a", "ba", "aba"), random.Random(2)
    chances = np.vstack([np.random.default_rng(1).random((len(pieces), 2)), [1e-7, 1e-7]])
    model = language.LanguageModel(("x", "y"), pieces, chances)

    def cuts(text):
        """Every way to cut the text, as rows of ``chances``."""
        if not text:
            yield []
        fits = [i for i, p in enumerate(pieces) if text.startswith(p)]
        for i in fits + [len(pieces)] * (text[:1] not in pieces and bool(text)):
            yield from ([i, *rest] for rest in cuts(text[len(pieces[i]) if i < len(pieces) else 1 :]))

    words = ["".join(pick.choice("abé") for _ in range(pick.randint(1, 7))) for _ in range(50)]
    ways = [[(chances[way].prod(0), way) for way in cuts("▁" + word)] for word in words]
    totals = np.array([sum(chance for chance, _ in found) for found in ways])
    finder = language.PieceFinder(pieces)
    assert np.allclose(language.log_likelihoods(words, model, finder), np.log(totals))
    times, wanted = np.arange(50), np.zeros(len(chances))
    for n, found, total in zip(times, ways, totals, strict=True):
        for chance, way in found:
            np.add.at(wanted, way, n * chance[0] / total[0])
    assert np.allclose(language.Cuts(words, finder).expected(chances[:, 0], times), wanted)


def test_language_of_held_out_text(spark):
    syllables = {"aa": ["the", "ing", "tion", "er"], "bb": ["sch", "ung", "keit", "der"]}
    pick = random.Random(4)
    rows = [(i, " ".join("".join(pick.choices(syllables[lang], k=2)) for _ in range(20)), lang) for i in range(60) for lang in syllables]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 40"), rounds=1)
    assert language.predict(df.where("doc_id >= 40"), model).join(df, "doc_id").where("lang_pred = lang").count() >= 40
    odd = language.predict(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert language.words_of("½ ² Xm² 3a_b") == ["xm", "a", "b"]


def test_copies_do_not_change_the_language_sample(spark):
    once = [(prose(i, 20), "aa") for i in range(5)] + [(prose(i, 20).upper(), "bb") for i in range(9, 14)]
    pieces = ["▁", *"abcdefghijklmnopqrstuvwxyz", "er", "ing"]
    plain, copied = (
        language.fit(spark.createDataFrame(rows, "text string, lang string"), pieces, docs_per_language=20, rounds=1)
        for rows in (once, once * 3 + once[:1] * 200 + once[5:6] * 200)
    )
    assert plain.languages == copied.languages == ("aa", "bb")
    assert np.allclose(plain.chances, copied.chances)


def test_edited_benchmark_items_are_found(spark):
    items = [(i, prose(100 + i, 40)) for i in range(5)] + [(9, None), (10, "...")]
    edited = items[2][1].split()
    edited[7], edited[20:22] = "changed", []
    rows = [(1, f"{prose(1)} {items[0][1]} {prose(2)}"), (2, f"{prose(3)} {' '.join(edited).upper()}"), (3, prose(4, 400)), (4, None)]
    found = contamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 2)}


def test_common_benchmark_items_are_no_evidence(spark):
    rows = [(i, f"Yes, {prose(i)} of course.") for i in range(6)]
    items = spark.createDataFrame([(1, "Yes"), (2, "!"), (3, prose(3))], "item_id long, text string")
    found = contamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 3)}


def test_benchmark_items_are_found_in_scripts_without_spaces(spark):
    """Random characters made up for the test, not real sentences."""
    pick = random.Random(6)

    def line(first: int, last: int, n: int) -> str:
        return "".join(chr(pick.randint(first, last)) for _ in range(n))

    scripts = [(0x4E00, 0x9000), (0x3042, 0x3093), (0x0E01, 0x0E2E)]
    items = [(i, line(*script, 40)) for i, script in enumerate(scripts)] + [(3, prose(7, 30))]
    rows = [(i, line(*script, 200) + items[i][1] + line(*script, 200)) for i, script in enumerate(scripts)]
    rows += [(3, "「" + items[3][1].replace(" ", "，") + "」"), (4, line(*scripts[0], 400))]
    found = contamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id, r.score) for r in found.collect()} == {(i, i, 1.0) for i in range(4)}


def test_licence_families(spark):
    assert all(re.search(licences.CUES, t) or "SPDX-License" in t for ts in licences.NOTICES.values() for t in ts)
    rows = [(1, prose(1) + "\nReleased under the MIT License.\n" + prose(2)), (2, "Your fishing licence has expired."), (3, prose(3))]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licences.fit(spark))
    assert {(r.doc_id, r.paragraph, r.family) for r in found.collect()} == {(1, 1, "mit"), (2, 0, "unknown")}


def test_wrapped_licence_headers(spark):
    gnu = """This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2}General Public License as published by
the Free Software Foundation, either version {3} of the License, or
(at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    lgpl = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
    listed = "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: MPL-2.0"
    commented = "\n".join(" * " + line for line in gnu.format("program", ":", "", 3).split("\n"))
    rows = [gnu.format("program", ":", "", 3), f"{prose(1)}\n{lgpl}\n\n{prose(2)}", mit, apache, listed, f"/*\n{commented}\n */"]
    found = licences.find_notices(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), licences.fit(spark))
    wanted = [(0, 0, "gpl"), (1, 1, "lgpl"), (2, 0, "mit"), (3, 0, "apache"), (4, 0, "mit"), (4, 1, "mpl"), (5, 1, "gpl")]
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == wanted


def test_neighbouring_licence_families(spark):
    agpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    wanted = [
        (agpl, "agpl"),
        (agpl.replace("Affero ", ""), "gpl"),
        ("SPDX-License-Identifier: AGPL-3.0-or-later", "agpl"),
        ("SPDX-License-Identifier: GPL-2.0-only", "gpl"),
        ("SPDX-License-Identifier: EPL-2.0", "epl"),
        ("SPDX-License-Identifier: ISC", "unknown"),
        ("SPDX-License-Identifier: CDDL-1.0", "unknown"),
        (cc.format(""), "cc-by"),
        (cc.format("-NonCommercial"), "cc-by-nc"),
        (cc.format("-ShareAlike"), "cc-by-sa"),
        (cc.format("-NonCommercial-ShareAlike"), "cc-by-nc-sa"),
        (cc.format("-NonCommercial-NoDerivatives"), "cc-by-nc-nd"),
        ("Licensed under CC BY-ND 4.0.", "cc-by-nd"),
        ("Licensed under CC BY 4.0.", "cc-by"),
    ]
    wanted += [(text, family) for family, texts in licences.NOTICES.items() for text in texts]
    rows, model = [(i, text) for i, (text, _) in enumerate(wanted)], licences.fit(spark)
    odd = spark.createDataFrame([*rows, (None, None), (None, "")], "doc_id long, text string").withColumn("family", F.lit("mit"))
    found = {r.doc_id: r.family for r in licences.find_notices(odd, model).collect()}
    assert found == {i: family for i, (_, family) in enumerate(wanted)}
    assert licences.find_notices(odd.limit(0), model).count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs):
    folder = run_dir(spark, "pipeline-test")
    spark.createDataFrame([(1, "nothing like it")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert set(stage(spark, table, folder).columns) == set(docs.columns)
            assert stage(spark, table, folder).count() <= docs.count()
