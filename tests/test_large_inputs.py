"""Readers that hold a piece of a large file at a time, and positions without extra shuffles."""

import io
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.functions import json_docs, protobuf
from keyloom.operators.batches import ordered_versions
from keyloom.operators.entities import entity_clusters, shared_attributes
from keyloom.operators.scan import numbered_groups
from keyloom.schema import INT_FIELDS, RECORD_FIELDS


def test_a_list_is_read_piece_by_piece(monkeypatch):
    monkeypatch.setattr(protobuf, "PIECE_BYTES", 64)
    entries = [bytes([65 + i % 26]) * (i % 150) for i in range(400)]
    varint = lambda n: bytes([n]) if n < 128 else bytes([n & 127 | 128, n >> 7])
    message = b"".join(b"\x0a" + varint(len(e)) + e for e in entries)
    part = io.BytesIO(message)
    found = protobuf.iter_entries(part.read)
    for e in entries:
        assert next(found) == e
    assert next(found, None) is None
    started = io.BytesIO(message)
    next(protobuf.iter_entries(started.read))
    assert started.tell() == 64
    for damaged in (message[:-1], b"\x12\x00", b"\x0a"):
        with pytest.raises(protobuf.MalformedMessage):
            list(protobuf.iter_entries(io.BytesIO(damaged).read))


def test_envelope_rows_leave_in_small_batches():
    # Documents made up for the test; the second is damaged on purpose.
    body = json.dumps({"org": [{"org": f"k{i}", "index": i} for i in range(4_000)]})
    docs = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "file_name": ["a", "b", "c"], "body": [body, "{", body]})
    found = list(json_docs.envelope_batches(iter([docs])))
    assert [b.num_rows for b in found] == [5_000, 3_001]
    rows = pa.Table.from_batches(found).to_pylist()
    assert [(r["doc_id"], r["position"], r["fault"]) for r in rows[3_999:4_002]] == [(1, 3_999, None), (2, None, "syntax"), (3, 0, None)]
    assert rows[-1]["org"] == "k3999" and rows[-1]["index"] == 3_999 and rows[-1]["name"] == ""


def test_positions_follow_seq_over_distant_ranges(spark):
    wide = F.when(F.col("id") % 2 == 0, F.col("id") * 100_000).otherwise(F.col("id"))
    fields = [F.lit(None).cast("int" if f in INT_FIELDS else "string").alias(f) for f in RECORD_FIELDS]
    changes = spark.range(50).select(wide.alias("seq"), *fields)
    found = ordered_versions(changes.union(changes)).orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(50))
    assert [r["seq"] for r in found] == sorted(i * 100_000 if i % 2 == 0 else i for i in range(50))
    assert found[0]["org"] == "" and found[0]["index"] == 0


def test_rows_of_files_are_numbered_in_file_order(spark):
    rows = spark.createDataFrame([("b", 0), ("a", 1), ("a", 0), ("c", 0), ("b", 1)], "file string, place int")
    found = {(r["file"], r["place"]): r["position"] for r in numbered_groups(rows, "file", "place").collect()}
    assert found == {("a", 0): 0, ("a", 1): 1, ("b", 0): 2, ("b", 1): 3, ("c", 0): 4}


def test_attributes_of_one_key_are_left_out(spark):
    edges = spark.createDataFrame([("a", "h:x"), ("b", "h:x"), ("a", "k:a"), ("b", "k:b"), ("c", "k:c")], "org string, attr string")
    assert sorted(map(tuple, shared_attributes(edges).collect())) == [("a", "h:x"), ("b", "h:x")]
    keyed = spark.createDataFrame([("a", "", "x.com"), ("b", "", "www.x.com/1"), ("c", "", "")], "org string, name string, website string")
    assert sorted(map(tuple, entity_clusters(keyed).collect())) == [("a", "a", 2), ("b", "a", 2)]
