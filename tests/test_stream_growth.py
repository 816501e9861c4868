"""Streams whose cost must not grow with the number of files, commits or stored records."""

import json

import pytest
from pyspark.sql import functions as F

from keyloom.operators import tables
from keyloom.schema import INT_FIELDS, RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sinks import versioned
from keyloom.streaming import commits, jobs


def changes(spark, first, last):
    """Made-up versions of 7 keys, numbered from ``first`` to ``last`` - 1."""
    columns = {f: F.col("id").cast("int") if f in INT_FIELDS else F.concat(F.lit(f), F.col("id") % 5) for f in RECORD_FIELDS}
    columns["org"] = F.concat(F.lit("key"), F.col("id") % 7)
    return spark.range(first, last, 1, 1).select(F.col("id").alias("seq"), *[c.alias(n) for n, c in columns.items()])


def newest(versions):
    return {r["org"]: r["seq"] for r in versions.groupBy("org").agg(F.max("seq").alias("seq")).collect()}


def stored(spark, root, shards=None):
    return {r["org"]: r["seq"] for r in tables.read_shards(spark, root, shards).collect()}


def data_folders(spark, root):
    return {v["path"] for v in versioned.history(spark, root) if v["path"].startswith(f"{root}/version=")}


@pytest.mark.parametrize("batch_bytes", [jobs.BATCH_BYTES, 1])
def test_running_counts_take_small_files_together_and_replays_once(spark, monkeypatch, batch_bytes):
    path, root = scratch_path(spark, "changes"), scratch_path(spark, "counts")
    monkeypatch.setattr(jobs, "BATCH_BYTES", batch_bytes)
    for first in (0, 30, 60, 45):
        changes(spark, first, first + 30).write.mode("append").parquet(path)
    counts = jobs.stream_domain_counts(spark, path, root).collect()
    assert {(r.domain, r.value): r.n for r in counts} == {
        (d, f"{f}{i}"): 18 for d, f in (("Ctry", "country"), ("Ind", "industry")) for i in range(5)
    }
    assert len(versioned.history(spark, f"{root}/counts")) == (4 if batch_bytes == 1 else 1)


def test_commits_do_not_rewrite_the_shards(spark):
    root = scratch_path(spark, "commits")
    table = f"{root}/table"
    first, second = changes(spark, 0, 100), changes(spark, 100, 135)
    commits.start(first.limit(0), root)
    commits.upsert_batch(first, root, 0, ["seq"], 10)
    assert stored(spark, table) == newest(first)
    for _ in range(2):  # delivered again, it changes nothing
        commits.upsert_batch(second, root, 1, ["seq"], 10)
        assert [v["records"] for v in versioned.history(spark, table)[1:]] == [10] * 13
        assert stored(spark, table) == newest(changes(spark, 0, 130))
    assert len(data_folders(spark, table)) == 2
    by_shard = [stored(spark, table, [s]) for s in range(32)]
    assert sum(map(len, by_shard)) == 7 and {k: v for some in by_shard for k, v in some.items()} == stored(spark, table)
    # Other writers see the added records, too.
    tables.refresh_shards(spark, table, changes(spark, 200, 201))
    assert stored(spark, table) == {**newest(changes(spark, 0, 130)), "key4": 200}


def test_keyed_table_stream_commits_without_rewriting_the_shards(spark):
    path, root = scratch_path(spark, "docs"), scratch_path(spark, "keyed")
    # Documents made up for the test: the last of equal keys is in the last file.
    docs = [(d, f"f{d}", json.dumps({"org": [{"org": f"k{i}", "index": 100 * d + i + 1} for i in range(20)]})) for d in range(6)]
    spark.createDataFrame(docs, "doc_id long, file_name string, body string").coalesce(1).write.parquet(path)
    lists = spark.createDataFrame([("Ctry", "", 1)], "domain string, value string, n long")
    found, _, _ = jobs.stream_to_keyed_table(spark, path, lists, root, commit_records=7)
    assert {r["org"]: r["index"] for r in found.collect()} == {f"k{i}": 501 + i for i in range(20)}
    assert [v["records"] for v in versioned.history(spark, f"{root}/table")[1:]] == [7] * 17 + [1]
    assert len(data_folders(spark, f"{root}/table")) == 3


def test_an_audited_feed_has_two_files_a_part(spark):
    path = scratch_path(spark, "feed")
    docs = spark.range(0, 40, 1, 8).select(F.format_string("%03d", "id").alias("file_name"))
    for _ in range(2):
        jobs._add_to_feed(docs, path)
    assert len(spark.read.parquet(path).inputFiles()) == 4
