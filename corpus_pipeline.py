"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes every
result as Parquet and reads it back as the next stage's documents, so a failure costs one
stage and no plan grows with the pipeline.  All stages but the last keep the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import binary_packing, near_duplicates, passage_matching, personal_data, severity
from keyloom.llm.queries import END_ID, tokenizer_file
from keyloom.session import scratch_path
from keyloom.sources.tables import read_table


def whole(docs: DataFrame) -> DataFrame:
    """(doc, text): each document in one column, so that no column of a stage clashes with one of its own."""
    return docs.select(F.struct("*").alias("doc"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not likely to be abusive."""
    model = severity.fit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return whole(docs).withColumn("severity", model.severity("text")).where("severity.toxic < 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item; short phrases inside a text do not count."""
    found = passage_matching.with_matches(whole(docs), read_table(spark, tables_dir, "benchmark"), "matches")
    return found.where(~F.exists("matches", lambda m: m.certain)).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    found = personal_data.with_spans(whole(docs), personal_data.learn_patterns(docs), "spans")
    covered = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars}
    return covered.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, each from one document."""
    pieces = binary_packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID, keep_encoder=False)
    return pieces.withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    path = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
