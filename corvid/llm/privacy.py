"""Finding personal data, and the words around it that would give it away.

Addresses, cards and phone numbers follow patterns. Once they are masked, rare words in the same text
may still tell whose they were. How strongly a word reveals a value is estimated from the whole
corpus: the pointwise mutual information of the two, against the information in the value itself.
At the full amount the word never stands in a text without the value, and knowing one is knowing the
other. Such words are removed, and those not far below it are replaced by their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.spans import masked, matches
from corvid.session import run_dir

KINDS = ("email", "ip", "card", "phone", "removed", "general")
#: Each kind's pattern and a cheap sign that a text may hold it. Possessive repeats, and starts only where
#: a run of characters starts or the last match ended, keep long runs from being searched again and again.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
#: Words, or whole addresses, so that parts of an address don't count as words.
TERM = PATTERNS["email"][0] + r"|\p{L}{3,}+"
#: Texts that must have both a word and a value before anything is concluded.
LEAST_TEXTS = 3
REMOVE_AT, GENERALISE_AT = 0.995, 0.9


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def _finds(text: Column, kind: str) -> Column:
    """One kind's valid spans: start, the kind's place in ``KINDS``, end, value."""
    pattern, sign = PATTERNS[kind]
    place = F.lit(KINDS.index(kind))
    spans = F.filter(matches(text, pattern), lambda x: _valid(kind, x["value"]))
    likely = text.contains(sign) if sign else text.rlike("[0-9][ -]?[0-9]")
    rows = F.transform(
        F.when(likely, spans), lambda x: F.struct(x["start"], place.alias("kind"), x["end"], x["value"])
    )
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    return F.coalesce(rows, none)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (a hash of the text) and ``spans`` of every row.

    ``spans`` has start, kind (its place in ``KINDS``) and end of each find, by start and then kind, in
    characters, ends exclusive. Null text counts as empty. Repeated rows, and rows without an id, are
    all kept. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "personal-data")
    texts = docs.select("doc_id", _text().alias("text"))
    by_kind = [_finds(F.col("text"), kind) for kind in PATTERNS]
    found = texts.select("doc_id", "text", F.array_sort(F.concat(*by_kind)).alias("found"))
    # Only texts with a value are needed again.
    held = F.when(F.size("found") > 0, F.col("text")).alias("text")
    found.select("doc_id", F.xxhash64("text").alias("digest"), "found", held).write.parquet(f"{path}/values")
    values = spark.read.parquet(f"{path}/values")

    hidden = _revealing_words(texts, values, f"{path}/words")
    plain = F.transform("found", lambda x: F.struct(x["start"], x["kind"], x["end"]))
    spans = F.when(F.col("hidden").isNull(), F.col("plain")).otherwise(F.array_sort(F.concat("plain", "hidden")))
    return values.select("doc_id", "digest", plain.alias("plain")).join(hidden, "digest", "left").select(
        "doc_id", "digest", spans.alias("spans")
    )


def _revealing_words(texts: DataFrame, values: DataFrame, path: str) -> DataFrame:
    """``digest`` and ``hidden``: all places, in texts with a value, of words that give the value away.

    A word's share of the information in a value can't reach ``GENERALISE_AT`` if the word is in more than
    ``total ** (1 - GENERALISE_AT) * n_value ** GENERALISE_AT`` texts, so more frequent words are dropped first.
    """
    spark = texts.sparkSession
    total = texts.count()

    def most_texts(n_value: str) -> Column:
        return F.lit(float(total)) ** (1 - GENERALISE_AT) * F.col(n_value) ** GENERALISE_AT * (1 + 1e-9)

    # Copies have the same words and values, so each text is looked at once and counts as often as it occurs.
    once = values.where(F.size("found") > 0).select("doc_id", "digest", F.array_distinct("found.value").alias("held"))
    once = once.dropDuplicates(["doc_id", "digest"]).groupBy("digest").agg(F.count("*").alias("copies"), F.first("held").alias("held"))
    each = once.select("digest", "copies", F.explode("held").alias("value"))
    value_texts = each.groupBy("value").agg(F.sum("copies").alias("n_value")).where(F.col("n_value") >= LEAST_TEXTS)
    each = each.join(value_texts, "value")

    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    term_texts = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    holders = each.groupBy("digest").agg(F.max("n_value").alias("most"))
    holding = values.where("text is not null").select("digest", "text").join(holders, "digest").dropDuplicates(["digest"])
    placed = holding.select("digest", "most", F.explode(matches(F.col("text"), TERM)).alias("t")).where(~F.col("t.value").contains("@"))
    placed = placed.select("digest", "most", F.lower("t.value").alias("term"), "t.start", "t.end")
    rare = placed.join(term_texts.where(F.col("n_term") >= LEAST_TEXTS), "term").where(F.col("n_term") <= most_texts("most"))
    rare.select("digest", "term", "n_term", "start", "end").write.parquet(path)
    rare = spark.read.parquet(path)

    pairs = rare.select("digest", "term", "n_term").distinct().join(each, "digest").where(F.col("n_term") <= most_texts("n_value"))
    together = pairs.groupBy("value", "term", "n_value", "n_term").agg(F.sum("copies").alias("n"))
    shared = F.log2(F.col("n") * F.lit(float(total)) / (F.col("n_term") * F.col("n_value")))
    share = F.try_divide(shared, F.log2(F.lit(float(total)) / F.col("n_value")))
    kind = F.when(share >= REMOVE_AT, KINDS.index("removed")).when(share >= GENERALISE_AT, KINDS.index("general"))
    revealing = together.where(F.col("n") >= LEAST_TEXTS).select("value", "term", kind.alias("kind")).dropna()
    chosen = pairs.join(revealing, ["value", "term"]).groupBy("digest", "term").agg(F.min("kind").alias("kind"))
    return (
        rare.join(chosen, ["digest", "term"])
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("hidden"))
    )


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with all finds masked in ``text``; other columns stay, but ``n_chars`` follows the new text.

    Values become ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``, words to generalise ``<WORD>``, and words to remove
    go. Overlapping finds are masked as one, by the kind of the first. Texts without finds stay as they are.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "digest"])
    a = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.xxhash64(_text()).alias("digest")).alias("a")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.digest") == F.col("b.digest"))
    labels = F.array(*[F.lit("" if kind == "removed" else f"<{kind.upper()}>") for kind in KINDS[:5]], F.lit("<WORD>"))

    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked(F.col("row.text"), F.col("spans"), labels))
    length = F.when(F.col("spans").isNotNull(), F.char_length(text).cast("long"))
    joined = a.join(found.alias("b"), same, "left").select("row", text.alias("masked"), length.alias("n_masked"))
    changed = {"text": F.col("masked"), "n_chars": F.coalesce(F.col("n_masked"), F.col("row.n_chars"))}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns])
