"""Training-data jobs over the ``documents`` and ``benchmark`` tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import (
    contamination,
    language,
    licences,
    packing,
    privacy,
    quality,
    secrets,
    simhash,
    substrings,
    token_counts,
    token_files,
)
from corvid.llm.spans import count_kind, span_text
from corvid.session import run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 ids, with a checksum of its ids."""
    placed = packing.pack(_documents(spark, data_dir))
    return placed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token ids to compressed files, read them back, and checksum each document."""
    out = run_dir(spark, "token-files")
    token_files.write(_documents(spark, data_dir), f"{out}/tokens", f"{out}/work")
    read = token_files.read(spark, f"{out}/tokens")
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles, and its group within two bits."""
    return simhash.near_duplicates(_documents(spark, data_dir), shingle_words=3)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram pieces in each document."""
    return token_counts.count_tokens(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents.

    The quarter with crc32 of the id's digits = 2 modulo 4 is held out of the fit.
    """
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.predict(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word and repetition counts, its quality, and whether it is kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    path = f"{run_dir(spark, 'quality')}/traits"
    counted = quality.traits(_documents(spark, data_dir).select("doc_id", "text"))
    counted.withColumn("row", F.struct("row.doc_id")).write.parquet(path)
    counted = spark.read.parquet(path)
    judged = quality.judge(counted, quality.fit(counted))
    return judged.select("row.doc_id", *counts, "base_failed", "kept", "quality")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, and the words beside it that would give it away."""
    found = privacy.find_personal_data(_documents(spark, data_dir))
    return _span_digests(found, privacy.KINDS, len(privacy.PATTERNS))


def _span_digests(found: DataFrame, kinds: tuple[str, ...], n_patterns: int) -> DataFrame:
    """``found`` with the number of spans of each pattern, a hash of these spans, and all spans as text."""
    counts = [count_kind(F.col("spans"), i).alias(f"n_{kind}") for i, kind in enumerate(kinds[:n_patterns])]
    digest = F.sha2(span_text(F.col("spans"), kinds, n_patterns).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), span_text(F.col("spans"), kinds).alias("spans"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in each document, found by pattern or because they look random."""
    docs = _documents(spark, data_dir)
    found = secrets.find_secrets(docs, secrets.fit(secrets.labelled_samples(docs)))
    return _span_digests(found, secrets.KINDS, len(secrets.PATTERNS))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, changed or not, and how well it matches."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination.find_items(_documents(spark, data_dir), items)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    left = substrings.remove_repeats(_documents(spark, data_dir), length=400)
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return left.select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),  # cuts may split characters
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of a document that speaks of a licence, and the licence's family."""
    return licences.find_notices(_documents(spark, data_dir), licences.fit(spark))
