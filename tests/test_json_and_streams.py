from keyloom.functions.json_docs import parse_envelope, parse_lists
from keyloom.plans import json as json_plans
from keyloom.plans import streams


def test_envelope_rules():
    # Documents below are made up for the test.
    fault, recs = parse_envelope('{"org":[{"Org":"a","NoEmp":5,"name":null,"rating":3,"org":"b"}],"x":1}')
    assert fault is None and recs[0]["org"] == "b" and recs[0]["noEmp"] == 5 and recs[0]["name"] == ""
    assert parse_envelope("{}") == (None, [])
    assert parse_envelope('{"org":[]}') == (None, [])
    assert parse_envelope('{"org":[{"index":"5"}]}')[0] == "shape"
    assert parse_envelope('{"org":[{"index":1.0}]}')[0] == "shape"
    assert parse_envelope('{"org":[{"index":2147483648}]}')[0] == "shape"
    assert parse_envelope('{"org":[{"name":5}]}')[0] == "shape"
    assert parse_envelope('{"org":[{"org":"a"}')[0] == "syntax"
    assert parse_envelope("[1]")[0] == "shape"
    assert parse_envelope('{"org":[{"name":"\\u00fc"}]}')[1][0]["name"] == "ü"


def test_list_rules():
    assert parse_lists('{"Ctry":{"A":1,"A":2},"Ind":{}}') == (None, [("Ctry", "A", 2)])
    assert parse_lists("{}") == (None, [])
    assert parse_lists('{"Ctry":{"A":1.5}}')[0] == "shape"
    assert parse_lists('{"Ctry":')[0] == "syntax"


def test_stream_records_equals_batch_scan(spark, sf001):
    batch = json_plans.json_envelope_scan(spark, sf001)
    stream = streams.stream_records(spark, sf001)
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_stream_restart_does_not_duplicate(spark, sf001, tmp_path):
    from keyloom.sources.tables import table_path
    from keyloom.streaming import jobs

    root = str(tmp_path / "upsert")
    first = jobs.stream_upsert(spark, table_path(sf001, "org_changes"), root).collect()
    again = jobs.stream_upsert(spark, table_path(sf001, "org_changes"), root).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_stream_to_keyed_table_counts_match_batch(spark, sf001):
    from keyloom.operators import validation as val
    from keyloom.session import scratch_path
    from keyloom.sources import json_envelopes as env
    from keyloom.sources.tables import table_path
    from keyloom.streaming import jobs

    lists = spark.read.parquet(f"{sf001}/domain_lists.parquet").select("domain", "value", "n").distinct()
    table, counts, stats = jobs.stream_to_keyed_table(
        spark, table_path(sf001, "feed_docs"), lists, scratch_path(spark, "t")
    )
    records = env.envelope_records(env.parse_envelopes(spark.read.parquet(f"{sf001}/feed_docs.parquet")))
    want = {r.domain: (r.found, r.not_found) for r in val.validation_summary(records, lists).collect()}
    assert {r.domain: (r.found, r.not_found) for r in counts.collect()} == want
    assert table.count() == records.select("org").distinct().count()
    assert stats.first()["rows"] == table.count()
