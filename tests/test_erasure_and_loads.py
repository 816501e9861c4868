from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from keyloom.operators import tables as tbl
from keyloom.operators.erasure import erase_keys
from keyloom.operators.loads import load_ledger
from keyloom.operators.sharding import with_shard
from keyloom.plans import protobuf, sharding
from keyloom.session import scratch_path
from keyloom.sinks import versioned
from keyloom.sources import protobuf_files
from keyloom.testing import compare

RECORD = "seq long, index int, org string, name string, website string, country string, description string, founded int, industry string, noEmp int"


def records(spark, keys):
    return spark.createDataFrame([(i, i, k, "n", "", "", "", 0, "", 0) for i, k in enumerate(keys)], RECORD)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (sharding.shard_skew_split, sharding.SHARD_SKEW_SPLIT_SQL),
        (protobuf.shard_file_fetch, protobuf.SHARD_FILE_FETCH_SQL),
    ],
)
def test_jobs_equal_their_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue({"sf0.001": "sf001", "odd": "odd"}[which])
    same, message = compare(job(spark, folder), sql, folder)
    assert same, message


def test_no_file_keeps_an_erased_record(spark):
    root = scratch_path(spark, "erasure")
    tbl.write_sharded(with_shard(records(spark, ["a", "b", "b", "", "A", "c"])), root)
    tbl.refresh_shards(spark, root, records(spark, ["b", "d"]))
    wanted = spark.createDataFrame([("b",), ("b",), ("",), ("missing",)], "org string")
    report, left = erase_keys(spark, root, wanted)
    removed = {r.shard: (r.records_removed, r.keys_removed) for r in report.collect() if r.records_removed}
    assert sum(n for n, _ in removed.values()) == sum(k for _, k in removed.values()) + 0 == 2 and left == []
    every_file = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(root)
    assert not every_file.where("org in ('b', '')").count()
    assert {r.org for r in tbl.read_shards(spark, root).collect()} == {"a", "A", "c", "d"}
    again, _ = erase_keys(spark, root, wanted)
    assert not again.where("records_removed > 0 or keys_removed > 0").count() and again.count() == 32


def test_a_stopped_erasure_is_finished_and_other_runs_folders_stay(spark, monkeypatch):
    root = scratch_path(spark, "erasure")
    tbl.write_sharded(with_shard(records(spark, ["a", "b"])), root)
    wanted = spark.createDataFrame([("b",)], "org string")
    with monkeypatch.context() as stopped:
        stopped.setattr(versioned, "_written", set())
        _, left = erase_keys(spark, root, wanted)
    assert len(left) == 1 and spark.read.parquet(left[0]).count() == 1
    assert erase_keys(spark, root, wanted)[1] == []
    assert not Path(left[0].removeprefix("file:")).exists()


def test_fetch_opens_only_the_files_it_needs(spark):
    path = scratch_path(spark, "files")
    protobuf_files.write_shard_files(with_shard(records(spark, ["a", "b", "a"])), path)
    shard = {r.org: r.shard for r in with_shard(spark.createDataFrame([("a",), ("b",)], "org string")).collect()}
    (Path(path.removeprefix("file:")) / f"Org{shard['b']}.pro").write_bytes(b"damaged")
    (row,) = protobuf_files.fetch_from_shard_files(spark, path, records(spark, ["a"])).collect()
    assert (row.found, row.position, row["index"]) == (True, 1, 2)
    with pytest.raises(Exception):
        protobuf_files.fetch_from_shard_files(spark, path, records(spark, ["a", "b"])).collect()
    assert protobuf_files.fetch_from_shard_files(spark, path, records(spark, [])).count() == 0


def test_ledger_equals_a_replay_day_by_day(spark):
    rng = Random(4)
    start = datetime(2024, 1, 1, 22)
    docs = [(i, f"f{rng.randrange(10**6):06d}", start + timedelta(hours=rng.randrange(150))) for i in range(60)]
    bodies = {d: None if rng.random() < 0.1 else [f"k{rng.randrange(25)}" for _ in range(rng.randrange(6))] for d, _, _ in docs}
    parsed = [(d, f, "syntax", None, None) for d, f, _ in docs if bodies[d] is None]
    parsed += [(d, f, None, p, k) for d, f, _ in docs for p, k in enumerate(bodies[d] or [])]
    table, expected = {}, []
    for day in sorted({t.date() for _, _, t in docs}):
        files = [(f, d) for d, f, t in docs if t.date() == day]
        good = [(f, d) for f, d in files if bodies[d] is not None]
        last = {k: order for order, k in sorted(((f, d, p), k) for f, d in good for p, k in enumerate(bodies[d]))}
        new = [k for k in last if k not in table]
        replaced = [k for k in last if k in table and last[k] > table[k]]
        table |= {k: last[k] for k in new + replaced}
        n = sum(len(bodies[d]) for _, d in good)
        expected.append((day, len(files), len(files) - len(good), n, len(new), len(replaced), len(last) - len(new) - len(replaced), len(table)))
    found = load_ledger(
        spark.createDataFrame(docs, "doc_id long, file_name string, arrived_at timestamp_ntz"),
        spark.createDataFrame(parsed, "doc_id long, file_name string, fault string, position int, org string"),
    )
    assert sorted(map(tuple, found.collect())) == expected
