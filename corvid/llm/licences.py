"""Finding licence notices in texts, by a classifier for paragraphs.

A logistic regression on the paragraph's words and word pairs, with mostly zero weights, tells the licence
family. It is trained on well-known notices with words left out at random, and on texts that speak of
licences or rights but name no family. A family needs a probability that such texts hardly ever reach,
and has to share enough word pairs with one of its notices, and the words that tell it from its neighbours;
else the paragraph's family is ``unknown``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import cut_lineage

UNKNOWN = "unknown"
#: Notices as they are commonly worded, by licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
    ),
    "reserved": ("All rights reserved.", "Copyright the authors. All rights reserved.", "All rights reserved. No part may be reproduced without permission."),
}
#: Words and word pairs, one of which each notice of a family has.
NAMES = {
    "apache": ("apache",),
    "mit": ("mit", "granted free"),
    "gpl": ("gpl", "general public"),
    "lgpl": ("lgpl", "lesser general", "library general"),
    "agpl": ("agpl", "affero general"),
    "bsd": ("bsd", "binary forms"),
    "mpl": ("mpl", "mozilla public"),
    "epl": ("epl", "eclipse public"),
    **{family: ("cc by", "creative commons") for family in NOTICES if family.startswith("cc-by")},
    "public-domain": ("public domain", "cc0"),
    "reserved": ("rights reserved",),
}
#: Words and word pairs that notices of the first families have, and those of the families after them don't.
TELLING = (
    (NAMES["lgpl"] + NAMES["agpl"], ("lgpl", "agpl"), ("gpl",)),
    (("by sa", "nc sa", "sharealike", "share alike"), ("cc-by-sa", "cc-by-nc-sa"), ("cc-by", "cc-by-nc", "cc-by-nd", "cc-by-nc-nd")),
    (("by nc", "noncommercial", "non commercial"), ("cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"), ("cc-by", "cc-by-sa", "cc-by-nd")),
    (
        ("by nd", "nc nd", "noderivatives", "noderivs", "no derivatives", "no derivs"),
        ("cc-by-nd", "cc-by-nc-nd"),
        ("cc-by", "cc-by-sa", "cc-by-nc", "cc-by-nc-sa"),
    ),
)
#: Texts with the notices' general words that name no family.
OTHERS = (
    "This software is licensed under the terms of an agreement between you and the vendor.",
    "Licensed under the terms found in the accompanying file.",
    "Released under a new license, version 5.",
    "See the license file for details of the license.",
    "A driving licence is required to rent a car.",
    "The licensed premises are open until midnight.",
    "The city granted a license to the company to operate the ferry.",
    "Copyright law protects the works of authors.",
    "You need permission to enter the building.",
    "The warranty covers parts and labour for two years.",
    "The work was released in version 3 for the general public.",
    "Redistribution of land was the aim of the reform.",
)
#: Every notice has one of these, in any case; paragraphs without them aren't looked at further.
CUES = r"(?i)licen[cs]e|copyright|copyleft|redistribut|permission|public\W+domain|rights\W+reserved"
#: A line that ends a sentence, and one that goes on with the sentence before it all the same.
ENDS = r"[.!?:;][^\p{L}\p{N}]*$"
GOES_ON = r"^[^\p{L}\p{N}]*(?:\p{Ll}|[0-9]+\.[0-9])"
#: Copies of each text in the training set, with words left out.
COPIES = 40
FEATURES = 1 << 14
LEAST_SHARE = 0.5


def _grams(text: Column) -> Column:
    """The text's words in lower case and its pairs of neighbouring words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![\p{N}])"), "")
    pairs = F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))[0]
    return F.array_distinct(F.concat(words, F.slice(pairs, 1, F.greatest(F.size(pairs) - 1, F.lit(0)))))


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, its classes in order, and the probability that a family needs."""

    pipeline: PipelineModel
    families: tuple[str, ...]
    least_probability: float


def fit(spark: SparkSession) -> LicenceModel:
    """Train on the notices. The needed probability is one that 99% of unseen texts without a family stay below."""
    labelled = [(family, text) for family, texts in NOTICES.items() for text in texts] + [(UNKNOWN, t) for t in OTHERS]
    texts = spark.createDataFrame(labelled, "family string, text string")
    copies = texts.select("family", "text", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
    thinned = F.filter(
        F.split("text", " "), lambda w, i: (F.col("copy") == 0) | (F.pmod(F.xxhash64("text", "copy", i), F.lit(100)) >= 15)
    )
    rows = cut_lineage(copies.select("family", "copy", _grams(F.array_join(thinned, " ")).alias("grams")))
    order = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60)
    seen = hashing.transform(order.transform(rows.where("copy % 4 != 3")))
    pipeline = PipelineModel([hashing, regression.fit(seen)])
    families = tuple(order.labels)
    chances = _families(pipeline.transform(rows.where((F.col("family") == UNKNOWN) & (F.col("copy") % 4 == 3))), families)
    reached = chances.agg(F.percentile("chance", 0.99)).first()[0]
    return LicenceModel(pipeline, families, max(0.5, reached))


def _families(scored: DataFrame, families: tuple[str, ...]) -> DataFrame:
    """Add the likeliest family other than ``unknown`` and its probability."""
    chances = vector_to_array("probability")
    known = [F.struct(chances[i].alias("chance"), F.lit(f).alias("family")) for i, f in enumerate(families) if f != UNKNOWN]
    return scored.withColumn("best", F.array_max(F.array(*known))).select(
        *[c for c in scored.columns if c != "family"], "best.chance", "best.family"
    )


def _named(family: Column, grams: Column) -> Column:
    """Whether the paragraph has the words that its family's notices have, and none that set a neighbour apart."""

    def has(words: tuple[str, ...]) -> Column:
        return F.arrays_overlap(grams, F.array(*map(F.lit, words)))

    fits = F.lit(False)
    for name, words in NAMES.items():
        fits = F.when(family == name, has(words)).otherwise(fits)
    for words, having, lacking in TELLING:
        fits = fits & F.when(family.isin(*having), has(words)).when(family.isin(*lacking), ~has(words)).otherwise(True)
    return fits


def _paragraphs(text: Column) -> Column:
    """The text's lines, those that a sentence is wrapped over together, each paragraph with its first line's number."""

    def starts(lines: Column) -> Column:
        def first(line: Column, i: Column) -> Column:
            before = F.get(lines, i - 1)
            blank = ~line.rlike(r"[\p{L}\p{N}]") | ~before.rlike(r"[\p{L}\p{N}]")
            return F.when((i == 0) | blank | (before.rlike(ENDS) & ~line.rlike(GOES_ON)), i)

        return F.array_compact(F.transform(lines, first))

    def cut(lines: Column, at: Column) -> Column:
        def paragraph(first: Column, k: Column) -> Column:
            end = F.coalesce(F.get(at, k + 1), F.size(lines))
            return F.struct(first.alias("first"), F.slice(lines, first + 1, end - first).alias("lines"))

        return F.transform(at, paragraph)

    def both(lines: Column) -> Column:
        return F.transform(F.array(starts(lines)), lambda at: cut(lines, at))[0]

    return F.transform(F.array(F.split(text, "\n")), both)[0]


def _candidates(paragraph: Column) -> Column:
    """The whole paragraph, and if it has several lines, also each line that speaks of a licence by itself."""

    def part(whole: bool, number: Column, text: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), number.alias("paragraph"), text.alias("text"))

    numbered = F.transform(paragraph["lines"], lambda line, i: part(False, paragraph["first"] + i, line))
    lines = F.filter(numbered, lambda x: x["text"].rlike(CUES))
    number = F.coalesce(F.get(lines, F.lit(0))["paragraph"], paragraph["first"])
    whole = F.array(part(True, number, F.array_join(paragraph["lines"], "\n")))
    return F.when(F.size(paragraph["lines"]) > 1, F.concat(whole, lines)).otherwise(whole)


def find_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Paragraphs that speak of a licence: ``doc_id``, ``paragraph``, ``family``, ``chance``, ``share``.

    Paragraphs are separated by line breaks, but lines that a sentence is wrapped over are one paragraph, unless
    they name licences one by one. ``paragraph`` is the number, from 0, of its first line that speaks of a licence.
    ``chance`` is the likeliest family's probability, ``share`` the largest part of one of its notices' words
    and word pairs that the paragraph has; if either is too low, or the family's name is missing, the family is
    ``unknown``. Null or empty texts have no paragraphs, and an empty table gives an empty one. Repeated rows, and rows without an id, are all reported. Columns besides
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    likely = docs.select("doc_id", "text").where(F.col("text").rlike(CUES))
    each = likely.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(_paragraphs(F.col("text"))).alias("p"))
    each = each.where(F.array_join("p.lines", "\n").rlike(CUES))
    each = each.select("doc_id", "row", "p.first", F.explode(_candidates(F.col("p"))).alias("x")).select("doc_id", "row", "first", "x.*")
    scored = _families(model.pipeline.transform(each.withColumn("grams", _grams(F.col("text")))), model.families)
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    known = spark.createDataFrame(notices, "family string, text string").select("family", _grams(F.col("text")).alias("notice"))
    known = known.groupBy("family").agg(F.collect_list("notice").alias("notices"))
    grams = F.col("grams")
    shares = F.transform("notices", lambda n: F.size(F.array_intersect(n, grams)) / F.size(n))
    # The notices are a constant of this module, so they fit every executor.
    found = scored.join(F.broadcast(known), "family").withColumn("share", F.array_max(shares))
    sure = (F.col("chance") >= model.least_probability) & (F.col("share") >= LEAST_SHARE) & _named(F.col("family"), grams)
    family = F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family")
    judged = found.select("doc_id", "row", "first", "whole", F.struct("paragraph", family, "chance", "share").alias("x"))
    judged = judged.groupBy("row", "first").agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(F.col("whole"), F.col("x"))).alias("whole"),
        F.collect_list(F.when(~F.col("whole"), F.col("x"))).alias("lines"),
    )
    named = F.filter("lines", lambda x: x["family"] != UNKNOWN)
    one = (F.size(named) == 1) & (F.get(named, F.lit(0))["family"] == F.col("whole.family"))
    chosen = F.when(F.size(named) == 0, F.array("whole")).when(one, named).otherwise(F.col("lines"))
    return judged.select("doc_id", F.explode(chosen).alias("x")).select("doc_id", "x.*")
