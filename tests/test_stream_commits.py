import pytest

from keyloom.operators.records import latest_by_key, record_columns
from keyloom.plans import json, records, streams, validation
from keyloom.schema import RECORD_FIELDS
from keyloom.session import scratch_path
from keyloom.sinks import versioned
from keyloom.sources.tables import TABLES, read_table, table_path
from keyloom.streaming import jobs


@pytest.fixture(scope="module")
def folders(spark, sf001):
    """The tables as folders of three Parquet files each."""
    path = scratch_path(spark, "folders")
    for name in TABLES:
        read_table(spark, sf001, name).repartition(3).write.parquet(table_path(path, name))
    return path


@pytest.mark.parametrize(
    "stream, batch, columns",
    [
        (streams.stream_records, json.json_envelope_scan, None),
        (streams.stream_validate, validation.validation_summary, None),
        (streams.stream_upsert, records.latest_by_key, [*RECORD_FIELDS, "seq"]),
        (streams.stream_domain_counts, validation.domain_counts, None),
    ],
)
def test_streams_over_several_files_equal_batch_jobs(spark, folders, sf001, stream, batch, columns):
    found, expected = stream(spark, folders), batch(spark, sf001)
    columns = columns or expected.columns
    assert sorted(map(tuple, found.select(columns).collect()), key=repr) == sorted(map(tuple, expected.select(columns).collect()), key=repr)


def test_commits_have_their_size_whatever_the_files(spark, folders):
    root = scratch_path(spark, "upsert")
    table = jobs.stream_upsert(spark, table_path(folders, "org_changes"), root, commit_records=400)
    changes = read_table(spark, folders, "org_changes")
    n = changes.count()
    sizes = [v["records"] for v in versioned.history(spark, f"{root}/table")[1:]]
    assert sizes == [400] * (n // 400) + ([n % 400] if n % 400 else [])
    expected = latest_by_key(changes.select("seq", *record_columns()))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.select(table.columns).collect()))


def test_empty_input_gives_an_empty_table(spark, folders):
    path = scratch_path(spark, "empty")
    read_table(spark, folders, "org_changes").limit(0).write.parquet(path)
    assert jobs.stream_upsert(spark, path, scratch_path(spark, "upsert")).count() == 0


@pytest.mark.parametrize("first", [None, 1])
def test_a_stopped_stream_stores_what_an_uninterrupted_one_does(spark, sf001, first):
    found = streams.stream_restart_audit(spark, sf001, first).collect()
    assert len(found) == 7
    assert all((r.missing, r.extra) == (0, 0) and r.rows_once == r.rows_resumed for r in found), found
    rows = {(r.stream, r.stored): r.rows_once for r in found}
    loaded = json.json_envelope_scan(spark, sf001)
    assert rows["stream_to_shards", "records"] == loaded.count()
    assert rows["stream_to_keyed_table", "records"] == loaded.select("org").distinct().count()
    assert rows["stream_to_keyed_table", "rejects"] == json.json_reject_report(spark, sf001).count()
