"""The corpus operators applied to the stored tables, one function per job.

Each function takes (spark, tables_dir) and works on whole tables and whole texts.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import (
    binary_packing,
    bit_planes,
    class_ngrams,
    near_duplicates,
    passage_matching,
    payload_archive,
    periodic_runs,
    personal_data,
    risk_thresholds,
    rule_ensemble,
    severity,
    syncmers,
    text_statistics,
    token_alignment,
)
from keyloom.session import scratch_path
from keyloom.sources.tables import read_table

END_ID = 2
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as compressed planes, read them back and digest each document."""
    path = scratch_path(spark, "token-planes")
    bit_planes.write_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return bit_planes.read_ids(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and read every record back."""
    path = scratch_path(spark, "page-archive")
    pages = payload_archive.digested(read_table(spark, tables_dir, "pages"))
    payload_archive.store(payload_archive.page_records(pages, ARCHIVE_DATE), pages, path)
    records = payload_archive.restore(spark, path)
    refers_to = F.regexp_extract(payload_archive.header_value("WARC-Refers-To"), r"<urn:page:(\d+)>", 1)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        payload_archive.header_value("WARC-Type").alias("record_type"),
        refers_to.try_cast("long").alias("refers_to"),
        "intact",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all documents into power-of-two sequences and digest each piece."""
    pieces = binary_packing.pack(
        read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID
    )
    return pieces.select(
        F.col("key").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def risk_controlled_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by quality rules that reject few good texts in any language."""
    documents = read_table(spark, tables_dir, "documents").withColumn("stratum", F.coalesce("lang", F.lit("")))
    path = scratch_path(spark, "text-statistics")
    text_statistics.with_statistics(documents, "text", ["doc_id", "stratum"]).write.parquet(path)
    statistics = spark.read.parquet(path)
    labels = read_table(spark, tables_dir, "labels").where("quality is not null").select("doc_id", "quality")
    labelled = statistics.join(labels.distinct(), "doc_id").withColumn("good", F.col("quality") == 1)
    judged = risk_thresholds.apply_cutoffs(statistics, risk_thresholds.fit_cutoffs(labelled))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
    )


def severity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade every document's abusive language; ``toxic`` marks those that a filter rejects."""
    documents = read_table(spark, tables_dir, "documents")
    model = severity.fit(documents, read_table(spark, tables_dir, "labels"))
    graded = documents.select("doc_id", model.severity("text").alias("s"))
    return graded.select("doc_id", F.col("s.expected").alias("severity"), (F.col("s.toxic") >= 0.5).alias("toxic"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality by rules learned from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    path = scratch_path(spark, "quality-statistics")
    text_statistics.with_statistics(documents, "text", ["doc_id"]).write.parquet(path)
    values = spark.read.parquet(path).select("doc_id", *[c.alias(n) for n, c in rule_ensemble.features().items()])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where("quality is not null").where(~held_out)
    chosen = risk_thresholds.choose_labelled(labels.select("doc_id", "quality"), "doc_id", rule_ensemble.MOST_LABELLED)
    model = rule_ensemble.fit(values.join(F.broadcast(chosen), "doc_id"), "quality")
    return values.select("doc_id", held_out.alias("held_out"), model.score().alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: doc_id, item_id, edit distance, and whether it is more than a short phrase."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    matched = passage_matching.with_matches(documents, read_table(spark, tables_dir, "benchmark"), "found")
    return matched.select("doc_id", F.inline("found"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies; ``class_key`` tells classes apart where keys repeat."""
    found = near_duplicates.classes(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("key").alias("doc_id"), "class_id", "class_size", F.hex("class_key").alias("class_key"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of spans by form, and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(documents, personal_data.learn_patterns(documents), "s")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", "s", F.filter("s", lambda s: s.base).alias("base")).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("s")).alias("spans"),
    )


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a class model learned from four fifths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = lambda key: F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 1, F.lit(False))
    model = class_ngrams.fit(documents.where(~held_out("doc_id")).select("text"))
    return class_ngrams.score(documents, model).select(
        F.col("key").alias("doc_id"),
        held_out("key").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document and over the corpus."""
    measures = token_alignment.align(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    return measures.withColumnRenamed("key", "doc_id")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how like the text they find ``edited`` and ``next_text``."""
    found = docs
    for column in ("text", "edited", "next_text"):
        found = syncmers.with_anchors(found, column, f"{column}_anchors")
    return found.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        syncmers.fingerprint("text_anchors").alias("fingerprint"),
        syncmers.fingerprint("edited_anchors").alias("edited_fingerprint"),
        syncmers.likeness("text_anchors", "edited_anchors").alias("near_edited"),
        syncmers.likeness("text_anchors", "next_text_anchors").alias("near_next"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest, and digests of all runs and of the text without them."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("a"), (-r.period).alias("b"))))
    line = lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n"))
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.a")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.b")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.b")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
