"""Cases at the edges: empty cuts, empty documents, control characters and long chains."""

import os

import pytest

from keyloom.functions.json_docs import parse_envelope
from keyloom.operators.components import connected_components
from keyloom.operators.tables import key_ranked_write, read_shards
from keyloom.plans import json
from keyloom.session import checkpoint_root, scratch_path


def test_long_chain_is_one_component(spark):
    edges = spark.range(2000).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(5000, 5001), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(2001), 0), 5000: 5000, 5001: 5000}


def test_ranked_table_with_empty_shards_can_be_read(spark):
    root = scratch_path(spark, "ranked")
    key_ranked_write(spark.createDataFrame([("a", 3)], "org string, shard int"), root, n=8)
    assert [tuple(r) for r in read_shards(spark, root).select("org", "shard").collect()] == [("a", 3)]


def test_empty_list_document_takes_part_in_the_diff(spark):
    rows = [(1, "2024-01-01", '{"Ctry":{"A":1}}'), (2, "2024-01-02", "{}"), (3, "2024-01-03", "{bad"), (4, "2024-01-04", '{"Ctry":{"A":1}}')]
    path = scratch_path(spark, "lists")
    spark.createDataFrame(rows, "list_id int, saved_at string, body string").selectExpr(
        "list_id", "cast(saved_at as timestamp) as saved_at", "body"
    ).write.parquet(f"{path}/list_docs.parquet")
    got = sorted((r.list_id, r.prev_list_id, r.value, r.change) for r in json.list_version_diff(spark, path).collect())
    assert got == [(2, 1, "A", "removed"), (4, 2, "A", "added")]


def test_null_is_no_list_of_records():
    assert parse_envelope('{"org":null}') == ("shape", [])
    assert parse_envelope("{}") == (None, [])


def test_cluster_without_shared_folder_is_an_error():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
