from pyspark.sql import functions as F

from keyloom.operators.scan import value_ranks
from keyloom.plans import streams
from keyloom.plans.protobuf import decoded, read_list, shard_file_export
from keyloom.schema import RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sources import protobuf_files
from keyloom.sources.tables import table_path
from keyloom.streaming import jobs


def test_small_parts_keep_the_list_in_order(spark, sf001):
    records = spark.read.parquet(f"{sf001}/org_changes.parquet").select(*RECORD_FIELDS).na.fill("").na.fill(0).limit(500)
    rows = [(*r, i) for i, r in enumerate(records.collect())]
    listed = spark.createDataFrame(rows, records.withColumn("position", F.lit(0).cast("long")).schema)
    path = scratch_path(spark, "small-parts")
    parts = protobuf_files.write_list(listed, path, parts=3, most_bytes=2_000)
    assert len(parts) > 20 and sum(p["rows"] for p in parts) == 500
    # A part ends with the record that fills it.
    longest = max(sum(len(v.encode()) for v in r if isinstance(v, str)) for r in rows)
    assert max(p["bytes"] for p in parts) < 2_000 + longest + 100
    back = decoded(read_list(spark, path)).select(*RECORD_FIELDS, "position").collect()
    assert sorted(map(tuple, back), key=lambda r: r[-1]) == rows


def test_shard_files_are_all_written(spark, sf001):
    files = shard_file_export(spark, sf001, n=64).collect()
    assert sorted(f.file_name for f in files) == sorted(f"Org{i}.pro" for i in range(64))
    stored = spark.read.parquet(f"{sf001}/org_changes.parquet").select("seq").distinct().count()
    assert sum(f.records for f in files) == stored


def test_ranks_follow_the_order_of_values(spark):
    names = spark.range(0, 3000, 1, 9).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    ranked = value_ranks(names.union(names), "name", "rank").orderBy("name").collect()
    assert [r["rank"] for r in ranked] == list(range(3000))
    assert value_ranks(names.limit(0), "name", "rank").count() == 0


def test_shard_stream_stores_counts_and_rejects(spark, sf001):
    root = scratch_path(spark, "shard-stream")
    lists = streams._lists(spark, sf001)
    docs = table_path(sf001, "feed_docs")
    table, counts = jobs.stream_to_shards(spark, docs, lists, root)
    assert {r.found + r.not_found for r in counts.collect()} == {table.count()}
    records, rejects = jobs.stream_records(spark, docs, scratch_path(spark, "records"))
    assert records.count() == table.count()
    assert spark.read.parquet(f"{root}/rejects").count() == rejects.count()
