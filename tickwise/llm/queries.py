"""The text operators applied to the tables of a data folder.

Each query takes ``(spark, data_dir)``, reads the whole ``documents`` table
(and ``benchmark`` or ``labels`` where the operation needs them) and returns
one row per document unless it says otherwise.  NULL texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (decontaminate, divergence, licenses, near_duplicates as near, packing, personal_data, phrases,
                          quality, repeats, secrets, sharding, token_files, toxicity)
from tickwise.llm.text import plain_words, whole
from tickwise.llm.tokens import tokenizer_file
from tickwise.sources.tables import read_table

SHARDS = 40


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def sized_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of near-equal bytes, copies side by side."""
    text = F.encode(whole(F.col("text")), "UTF-8")
    records = _texts(spark, data_dir).select(
        "doc_id", (F.octet_length("text") + 16).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("group_hash"), F.xxhash64("doc_id").alias("own_hash"))
    records = records.withColumn("size", F.coalesce("size", F.lit(16)).cast("long"))
    return sharding.shard_evenly(records, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases of each document: how many, where, and the licences they name."""
    found = licenses.scan_licenses(_texts(spark, data_dir))
    item = F.col("license")
    return found.select(
        "doc_id", item["n_words"].alias("n_words"), F.size(item["base_places"]).cast("long").alias("n_base"),
        F.array_min(item["base_places"]).cast("long").alias("first_word"),
        F.array_max(item["base_places"]).cast("long").alias("last_word"),
        F.array_join(item["base_labels"], ",").alias("base_labels"),
        F.array_join(item["labels"], ",").alias("labels"), item["score"].alias("score"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand inside benchmark passages, and whether they contaminate it."""
    docs = _texts(spark, data_dir)
    hits = decontaminate.benchmark_hits(docs, read_table(spark, data_dir, "benchmark").select("item_id", "text"))
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "n_hit",
                       F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")),
                          "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size(F.coalesce("items", F.array().cast("array<string>"))), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.encode(F.coalesce(F.array_join("items", ","), F.lit("")), "UTF-8"), 256).alias("items_sha256"),
        decontaminate.contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and the verdict of the fitted rule votes."""
    measured = quality.with_measures(_texts(spark, data_dir), "quality")
    model = quality.learn_votes(measured, "quality")
    m = F.col("quality")
    failed, score = quality.base_failed(m), model.score(m)
    return measured.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (score >= 0.5)).alias("kept"), score.alias("score"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written in directly addressable files, and each document's place there."""
    files = token_files.write_token_files(_texts(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(files)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens: one row per piece of a document."""
    return packing.pack_documents(_texts(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, counted by kind, with their positions."""
    found = secrets.find_secrets(_texts(spark, data_dir))
    base = [r.kind for r in secrets.BASE]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *[counted(k) for k in base],
                        F.sha2(F.encode(joined(of_base), "UTF-8"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a lexicon learned from the labelled documents outside the held-out third."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(3)) == 1
    docs = _texts(spark, data_dir)
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-equal documents that each document belongs to, and whether it stays."""
    return near.near_duplicates(_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document inside 400-byte strings that occur again anywhere, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return repeats.cut_repeats(_texts(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: what fixed patterns find, counted by kind, and all spans with those of the tagger."""
    docs = _texts(spark, data_dir)
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(of_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_pattern = F.filter("spans", lambda s: s["by_pattern"])
    return found.select("doc_id", *[counted(k) for k in personal_data.KINDS],
                        F.sha2(F.encode(joined(of_pattern), "UTF-8"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source are from those of the other sources of its language, and which words mark it."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents").select("lang", "source", "text"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above what their parts explain."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
