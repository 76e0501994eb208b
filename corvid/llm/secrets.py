"""Finding passwords, tokens and keys in texts: known forms by pattern, others because they look random.

Two Markov models give the chance of each character after the one before it: one for random strings, one for
ordinary identifiers. A long string is a secret if it is much likelier under the first, by the sum of
log-likelihood ratios over its characters. Both models are tables of counts from labelled samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.spans import let, masked, matches

KINDS = ("assign", "access", "hex", "random")
#: A name and the value given to it; the value counts from ``LEAST_VALUE`` characters on.
ASSIGNED = (
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
LEAST_VALUE = 12
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
}
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
#: Strings long enough to be judged, and shorter ones that the models also learn from.
LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
LEARNT = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+={0,2}"
#: Characters are told apart by their ASCII codes.
CODES = 128
#: The share of characters that may be anything in either kind of string, so that no single one decides.
SLIPS = 0.05
#: How many bits likelier a string must be as a random one.
LEAST_BITS = 24.0


def labelled_samples(docs: DataFrame, n_random: int = 20_000) -> DataFrame:
    """``(value, secret)``: the corpus's different long strings, labelled by whether a pattern caught them anywhere.

    ``n_random`` made-up random strings in the usual alphabets are added as secrets, so that forms count too which
    no pattern knows. They are hashes of the numbers from 0 on, so every run has the same ones.
    """
    text = F.col("text").cast("string")
    caught = [
        F.regexp_extract_all(text, F.lit(pattern), F.lit(int(kind == "assign"))) for kind, pattern in PATTERNS.items()
    ]

    def labelled(values: Column, secret: bool) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(secret).alias("secret")))

    # The value of an assignment is as long a string as any other, so it is met twice; one catch is enough.
    found = F.concat(labelled(F.regexp_extract_all(text, F.lit(LEARNT), F.lit(0)), False), labelled(F.concat(*caught), True))
    strings = docs.select(F.explode(found).alias("s")).select("s.*").groupBy("value").agg(F.max("secret").alias("secret"))

    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    base64 = F.base64(F.unhex(digest))
    plain = F.translate(base64, "+/=", "")
    form = F.array(base64, plain, F.upper(plain), digest)[(F.col("id") % 4).cast("int")]
    made = docs.sparkSession.range(n_random).select(form.alias("value"), F.lit(True).alias("secret"))
    return strings.filter(F.char_length("value") >= LEAST_VALUE).unionAll(made)


def _steps(value: Column) -> Column:
    """Each character after the first with the one before it, as one number."""

    def pairs(codes: Column) -> Column:
        n = F.size(codes) - 2  # the split leaves an empty string at the end
        return F.zip_with(F.slice(codes, 1, n), F.slice(codes, 2, n), lambda a, b: a * CODES + b)

    return let(F.transform(F.split(value, "(?!^)"), F.ascii), pairs)


def fit(samples: DataFrame) -> DataFrame:
    """One row with ``bits``: for each pair of characters, by how many bits the second is likelier in a random string.

    ``samples`` has ``value`` (ASCII strings) and ``secret``. Unseen steps are estimated from how common the character
    is, and that from equal chances, so without samples of either kind nothing is likelier.
    """
    steps = samples.filter(F.char_length("value") > 1).select("secret", F.explode(_steps(F.col("value"))).alias("step"))
    counts = steps.groupBy("step").agg(
        *[F.count(F.when(F.col("secret") == secret, F.lit(1))).alias(n) for n, secret in (("random", True), ("ordinary", False))]
    )
    grid = samples.sparkSession.range(CODES * CODES).select(F.col("id").cast("int").alias("step"))
    grid = grid.join(counts, "step", "left").fillna(0).select(
        "step", F.floor(F.col("step") / CODES).alias("before"), (F.col("step") % CODES).alias("after"), "random", "ordinary"
    )
    after = grid.groupBy("after").agg(F.sum("random").alias("random_after"), F.sum("ordinary").alias("ordinary_after"))
    before = grid.groupBy("before").agg(F.sum("random").alias("random_before"), F.sum("ordinary").alias("ordinary_before"))
    everything = grid.agg(F.sum("random").alias("random_all"), F.sum("ordinary").alias("ordinary_all"))

    def chance(kind: str) -> Column:
        common = (F.col(f"{kind}_after") + 1) / (F.col(f"{kind}_all") + CODES)
        learnt = (F.col(kind) + CODES * common) / (F.col(f"{kind}_before") + CODES)
        return F.lit(SLIPS / CODES) + F.lit(1 - SLIPS) * learnt

    joined = grid.join(after, "after").join(before, "before").join(F.broadcast(everything))
    bits = F.log2(chance("random") / chance("ordinary"))
    ordered = F.array_sort(F.collect_list(F.struct("step", bits.alias("bits"))))
    return joined.agg(F.transform(ordered, lambda x: x["bits"]).alias("bits"))


def _found(text: Column, bits: Column, least_bits: float) -> Column:
    """All spans of a text, by start and then kind."""
    names = F.lower(text)
    likely = {
        "assign": F.lit(False),
        "access": text.contains("AKIA"),
        "hex": F.lit(True),
    }
    for name in NAMES:
        likely["assign"] = likely["assign"] | names.contains(name)
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")

    def placed(spans: Column, kind: str) -> Column:
        place = F.lit(KINDS.index(kind)).alias("kind")
        return F.coalesce(F.transform(spans, lambda x: F.struct(x["start"], place, x["end"])), none)

    by_kind = []
    for kind, pattern in PATTERNS.items():
        spans = matches(text, pattern)
        if kind == "assign":
            spans = F.filter(spans, lambda x: F.char_length(F.regexp_extract(x["value"], ASSIGNED, 1)) >= LEAST_VALUE)
        by_kind.append(placed(F.when(likely[kind], spans), kind))

    def looks_random(x: Column) -> Column:
        ratio = F.aggregate(_steps(x["value"]), F.lit(0.0), lambda done, step: done + bits[step])
        unknown = x["value"].rlike(rf"\A{LONG}\z") & ~x["value"].rlike(rf"\A(?:{PATTERNS['access']}|[0-9a-f]++)\z")
        return unknown & (ratio >= least_bits)

    # Known forms take part in the search, so that what they hold isn't found a second time.
    candidates = matches(text, "|".join([*PATTERNS.values(), LONG]))
    random = F.filter(F.when(text.rlike(LONG), candidates), looks_random)
    return F.array_sort(F.concat(*by_kind, placed(random, "random")))


def find_secrets(docs: DataFrame, model: DataFrame, least_bits: float = LEAST_BITS) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: start, kind (its place in ``KINDS``) and end of each find.

    Spans are in characters, ends exclusive, by start and then kind. Null text counts as empty. Repeated rows, and rows
    without an id, are all kept; columns besides ``doc_id`` and ``text`` are ignored. An empty table gives no
    rows. ``model`` comes from :func:`fit`.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # The model is one row, whatever it was learnt from.
    each = docs.select("doc_id", text.alias("text")).crossJoin(F.broadcast(model.select("bits")))
    return each.select("doc_id", _found(F.col("text"), F.col("bits"), least_bits).alias("spans"))


def mask(docs: DataFrame, model: DataFrame, least_bits: float = LEAST_BITS) -> DataFrame:
    """``docs`` with each find in ``text`` replaced by ``<SECRET>``; all else stays as it is."""
    labels = F.array(*[F.lit("<SECRET>")] * len(KINDS))
    text = F.col("row.text").cast("string")
    each = docs.select(F.struct("*").alias("row")).crossJoin(F.broadcast(model.select("bits")))

    def hidden(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, masked(text, spans, labels)).otherwise(text)

    changed = F.when(text.isNotNull(), let(_found(text, F.col("bits"), least_bits), hidden))
    return each.select(*[changed.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
