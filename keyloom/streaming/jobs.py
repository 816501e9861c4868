"""Streaming ingestion, validation, upserts, shard writes, running counts and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import records as rec
from keyloom.operators import tables as tbl
from keyloom.operators import validation as val
from keyloom.operators.payloads import bucket_stats, encode_payloads
from keyloom.operators.scan import ordinal
from keyloom.operators.sharding import with_shard
from keyloom.schema import RECORD_FIELDS
from keyloom.sinks import versioned
from keyloom.sources import json_envelopes as env
from keyloom.streaming import commits

COMMIT_RECORDS = 10_000
BATCH_BYTES = 256_000_000


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with micro-batches of ``BATCH_BYTES``, or of a number of files.

    A micro-batch has fixed costs, so a table of many small files takes several at once.

    ``path`` is a folder of Parquet files, or a single file, in which case its
    folder is watched for files of that name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_files(stream: DataFrame, out: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    """Drain a stream into Parquet with the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    """Drain a stream through ``handler(batch_df, batch_id)``."""
    (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _stored(report: DataFrame, path: str) -> DataFrame:
    """A report written as the newest version at ``path`` and read back."""
    versioned.write_version(report, path)
    return versioned.read_current(report.sparkSession, path)


def stream_records(spark: SparkSession, docs_path: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Envelope documents streamed into record rows; (records, rejected documents)."""
    parsed = env.parse_envelopes(file_stream(spark, docs_path, files_per_trigger=1))
    run_to_files(parsed, f"{root}/parsed", f"{root}/_checkpoint")
    stored = spark.read.parquet(f"{root}/parsed")
    return env.envelope_records(stored), env.envelope_rejects(stored)


def stream_validate(spark: SparkSession, changes_path: str, lists: DataFrame, root: str) -> DataFrame:
    """Every streamed record with its two flags stored; totals per domain from stored flags."""
    stream = file_stream(spark, changes_path).select("seq", *RECORD_FIELDS)
    flagged = val.validation_flags(stream.select("seq", *rec.record_columns()), lists)
    run_to_files(flagged, f"{root}/flagged", f"{root}/_checkpoint")
    stored = spark.read.parquet(f"{root}/flagged").dropDuplicates(["seq"])
    return val.validation_counts(stored)


def stream_upsert(spark: SparkSession, changes_path: str, root: str, commit_records: int = COMMIT_RECORDS) -> DataFrame:
    """Upsert streamed versions into ``table`` in commits of ``commit_records``; the table as it ends up.

    The table is current after every commit, and the remainder is committed when the input ends.
    """
    stream = file_stream(spark, changes_path).select("seq", *rec.record_columns())
    commits.start(spark.createDataFrame([], stream.schema), root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        commits.upsert_batch(batch, root, batch_id, ["seq"], commit_records)

    run_batches(stream, handle, f"{root}/_checkpoint")
    commits.flush(spark, root, ["seq"], commit_records)
    return tbl.read_shards(spark, f"{root}/table").select(*RECORD_FIELDS, "seq")


def stream_sharded_write(spark: SparkSession, changes_path: str, root: str) -> DataFrame:
    """Streamed versions staged, then the sharded table written once input ends."""
    stream = file_stream(spark, changes_path).select("seq", *rec.record_columns())
    run_to_files(stream, f"{root}/staged", f"{root}/_checkpoint")
    staged = spark.read.parquet(f"{root}/staged").dropDuplicates(["seq"])
    tbl.write_sharded(with_shard(staged), f"{root}/table")
    return tbl.read_shards(spark, f"{root}/table").select(*RECORD_FIELDS, "seq", "shard")


def stream_domain_counts(spark: SparkSession, changes_path: str, root: str) -> DataFrame:
    """Running (domain, value) counts stored after every micro-batch, replays counted once.

    ``seen`` holds the records that were counted.  A micro-batch is compared with those in its own
    range of ``seq`` only, so a feed in order reads next to nothing of them.
    """
    stream = file_stream(spark, changes_path).select("seq", "country", "industry")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["seq"]).na.fill("", ["country", "industry"])
        earlier = [v["path"] for v in versioned.history(spark, f"{root}/seen") if v["batch"] < batch_id]
        if earlier:
            first, last = batch.agg(F.min("seq"), F.max("seq")).first()
            seen = spark.read.parquet(*earlier).where(F.col("seq").between(first, last))
            new = new.join(seen.select("seq"), "seq", "left_anti")
        path = versioned.write_version(new, f"{root}/seen", properties={"batch": batch_id})
        _add_counts(val.domain_counts(spark.read.parquet(path)), f"{root}/counts", batch_id, ["domain", "value"])

    run_batches(stream, handle, f"{root}/_checkpoint")
    return versioned.read_current(spark, f"{root}/counts")


def stream_lookup(spark: SparkSession, probes_path: str, table_root: str, root: str) -> DataFrame:
    """A stream of requested keys answered against the static keyed table."""
    stored = tbl.read_shards(spark, table_root).select("org", "seq")
    probes = file_stream(spark, probes_path).select("probe_id", "list_name", "org")
    answered = probes.join(stored, "org", "left").select(
        "probe_id", "list_name", "org", F.col("seq").isNotNull().alias("found"), "seq"
    )
    run_to_files(answered, f"{root}/answers", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/answers").dropDuplicates(["probe_id"])


def _add_counts(batch_counts: DataFrame, path: str, batch_id: int, by: Sequence[str] = ("domain",)) -> None:
    """Store running counts, one row per ``by``, as they stand after a micro-batch."""
    spark = batch_counts.sparkSession
    before = [v["path"] for v in versioned.history(spark, path) if v["batch"] < batch_id]
    total = batch_counts.unionByName(spark.read.parquet(before[-1])) if before else batch_counts
    summed = total.groupBy(*by).agg(*[F.sum(c).alias(c) for c in total.columns if c not in by])
    versioned.write_version(summed, path, properties={"batch": batch_id})


def _each_batch_once(spark: SparkSession, path: str) -> DataFrame:
    """What micro-batches stored at ``path``; of one delivered again, the last delivery."""
    kept = {v["batch"]: v["path"] for v in versioned.history(spark, path)}
    return spark.read.parquet(*kept.values())


def _validated_documents(
    docs: DataFrame, lists: DataFrame, root: str, on_records, after_batch=lambda batch_id: None
) -> None:
    """Streamed envelope documents: parsed once, checked, counted and handed to ``on_records``.

    Running counts are in ``counts`` and documents that were not loaded in ``rejects``.
    """
    spark = docs.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = versioned.write_version(env.parse_envelopes(batch), f"{root}/parsed", properties={"batch": batch_id})
        parsed = spark.read.parquet(path)
        records = env.envelope_records(parsed)
        versioned.write_version(env.envelope_rejects(parsed), f"{root}/rejects", properties={"batch": batch_id})
        _add_counts(val.validation_summary(records, lists), f"{root}/counts", batch_id)
        on_records(records, batch_id)
        after_batch(batch_id)

    run_batches(docs, handle, f"{root}/_checkpoint")


def stream_to_keyed_table(
    spark: SparkSession,
    docs_path: str,
    lists: DataFrame,
    root: str,
    commit_records: int = COMMIT_RECORDS,
    after_batch=lambda batch_id: None,
    files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Envelopes streamed through validation into the keyed table.

    The lists are stored first.  The table is committed every ``commit_records`` records and
    when the input ends.  Returns (keyed table, validation counts, table statistics), stored
    under ``root`` in ``table``, ``counts`` and ``statistics``; ``rejects`` lists documents that
    were not loaded.  ``after_batch`` is called when a micro-batch is done but not yet marked so.
    """
    order = ["file_name", "position"]
    if not versioned.history(spark, f"{root}/domains"):
        versioned.write_version(lists, f"{root}/domains", partition_by=("domain",))
    commits.start(env.envelope_records(spark.createDataFrame([], env.ENVELOPE_SCHEMA)), root)
    _validated_documents(
        file_stream(spark, docs_path, files_per_trigger),
        versioned.read_current(spark, f"{root}/domains"),
        root,
        lambda records, batch_id: commits.upsert_batch(records, root, batch_id, order, commit_records),
        after_batch,
    )
    commits.flush(spark, root, order, commit_records)
    table = tbl.read_shards(spark, f"{root}/table").select(*RECORD_FIELDS)
    statistics = _stored(bucket_stats(encode_payloads(table)), f"{root}/statistics")
    return table, versioned.read_current(spark, f"{root}/counts"), statistics


def stream_to_shards(
    spark: SparkSession,
    docs_path: str,
    lists: DataFrame,
    root: str,
    after_batch=lambda batch_id: None,
    files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Envelopes streamed and validated; the 32-shard table written when input ends.

    Returns (shard table rows, validation counts); the counts are stored in ``counts``
    and the documents that were not loaded in ``rejects`` beside the table.  ``seq`` is the input position
    over accepted records in (file_name, position) order.
    """
    stream = file_stream(spark, docs_path, files_per_trigger)
    _validated_documents(stream, lists, root, lambda records, batch_id: None, after_batch)
    staged = env.envelope_records(_each_batch_once(spark, f"{root}/parsed"))
    ordered = ordinal(staged, ["file_name", "position"], out="seq")
    tbl.write_sharded(with_shard(ordered.select(*RECORD_FIELDS, "seq")), f"{root}/table")
    table = tbl.read_shards(spark, f"{root}/table").select(*RECORD_FIELDS, "shard", "seq")
    return table, versioned.read_current(spark, f"{root}/counts")


class Stopped(Exception):
    """Raised by the restart audit to stop a stream before its last micro-batch is marked done."""


def _differences(stream: str, stored: str, once: DataFrame, resumed: DataFrame) -> DataFrame:
    """Rows that only one of two tables holds; a repeated row counts each time."""
    sides = once.withColumn("_d", F.lit(1)).unionByName(resumed.withColumn("_d", F.lit(-1)))
    rows = sides.groupBy(*once.columns).agg(F.sum("_d").alias("_more"), F.count_if(F.col("_d") == 1).alias("_once"), F.count("*").alias("_all"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.agg(
        total("_once").alias("rows_once"),
        total(F.col("_all") - F.col("_once")).alias("rows_resumed"),
        total(F.greatest("_more", F.lit(0))).alias("missing"),
        total(F.greatest(-F.col("_more"), F.lit(0))).alias("extra"),
    ).select(F.lit(stream).alias("stream"), F.lit(stored).alias("stored"), "*")


def _add_to_feed(docs: DataFrame, path: str) -> None:
    """Add documents to a feed folder as two files, however many tasks they come from.

    The audit streams one file at a time, so more files would only mean more micro-batches.
    """
    docs.repartitionByRange(2, "file_name").write.mode("append").parquet(path)


def restart_audit(spark: SparkSession, docs: DataFrame, lists: DataFrame, root: str, first: int | None = None) -> DataFrame:
    """Compare every table of an uninterrupted run of both document streams with a stopped one.

    The second run gets the first ``first`` documents in input order (half of them by default),
    stops before its last micro-batch is marked done, and resumes with that micro-batch delivered
    again and the other documents after it.  One row per stream and stored table.
    """
    placed = ordinal(docs.withColumn("_one", F.lit(0)), ["file_name", "_one"], out="_place").drop("_one")
    first = docs.count() // 2 if first is None else first
    feeds = {}
    for name in ("once", "resumed"):
        feeds[name] = f"{root}/feed-{name}"
        head = placed if name == "once" else placed.where(F.col("_place") < first)
        _add_to_feed(head.drop("_place"), feeds[name])
    runs = {"stream_to_keyed_table": stream_to_keyed_table, "stream_to_shards": stream_to_shards}

    def stop(batch_id: int) -> None:
        if batch_id == last:
            raise Stopped

    last = len(spark.read.parquet(feeds["resumed"]).inputFiles()) - 1
    for stream, run in runs.items():
        run(spark, feeds["once"], lists, f"{root}/once/{stream}", files_per_trigger=1)
        try:
            run(spark, feeds["resumed"], lists, f"{root}/resumed/{stream}", after_batch=stop, files_per_trigger=1)
        except StreamingQueryException as error:
            if Stopped.__name__ not in str(error):
                raise
    _add_to_feed(placed.where(F.col("_place") >= first).drop("_place"), feeds["resumed"])
    parts = []
    for stream, run in runs.items():
        run(spark, feeds["resumed"], lists, f"{root}/resumed/{stream}", files_per_trigger=1)
        both = [f"{root}/{name}/{stream}" for name in ("once", "resumed")]
        tables = {
            "records": [tbl.read_shards(spark, f"{r}/table") for r in both],
            "counts": [versioned.read_current(spark, f"{r}/counts") for r in both],
            "rejects": [_each_batch_once(spark, f"{r}/rejects") for r in both],
        }
        if stream == "stream_to_keyed_table":
            tables["domain_lists"] = [versioned.read_current(spark, f"{r}/domains") for r in both]
        parts += [_differences(stream, stored, *pair) for stored, pair in tables.items()]
    return reduce(DataFrame.unionByName, parts)
