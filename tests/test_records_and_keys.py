from pyspark.sql import functions as F

from keyloom.operators import records as rec
from keyloom.operators.bloom import build, might_contain, size_for
from keyloom.operators.entities import attribute_edges, entity_clusters
from keyloom.operators.lookup import stored_keys
from keyloom.plans import records as record_plans

CHANGES_DDL = (
    "seq bigint, feed_file string, pos int, exported_at timestamp_ntz, index int, org string, "
    "name string, website string, country string, description string, founded int, industry string, noEmp int"
)


def test_latest_by_key_ignores_partitioning_and_index(spark):
    rows = [
        (1, "f", 0, None, 9, "k", "old", None, None, None, None, None, None),
        (5, "f", 1, None, 1, "k", "new", None, None, None, None, None, None),
        (5, "f", 1, None, 1, "k", "new", None, None, None, None, None, None),
        (2, "f", 2, None, 3, None, "nullkey", None, None, None, None, None, None),
        (3, "f", 3, None, 4, "K", "upper", None, None, None, None, None, None),
        (4, "f", 4, None, 5, "k ", "padded", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, CHANGES_DDL)
    for parts in (1, 3, 7):
        got = {r.org: (r.name, r.seq, r["index"], r.country) for r in rec.latest_by_key(df.repartition(parts)).collect()}
        assert got == {
            "k": ("new", 5, 1, ""),
            "": ("nullkey", 2, 3, ""),
            "K": ("upper", 3, 4, ""),
            "k ": ("padded", 4, 5, ""),
        }


def test_version_changes_split_over_buckets(spark):
    rows = [(s, "f", 0, None, 1, "hot", f"n{s // 3}", None, None, None, None, None, None) for s in range(40)]
    df = spark.createDataFrame(rows, CHANGES_DDL)
    from keyloom.operators.scan import previous_in_group

    versions = rec.record_versions(df)
    small = previous_in_group(versions, ["org"], "seq", ["name"], bucket_width=4)
    got = sorted((r.seq, r.prev_seq) for r in small.collect())
    assert got == [(s, s - 1 if s else None) for s in range(40)]
    diff = rec.version_changes(versions).collect()
    assert {r.seq for r in diff if r.changed == ["name"]} == {3, 6, 9, 12, 15, 18, 21, 24, 27, 30, 33, 36, 39}


def test_bloom_filter_has_no_false_misses(spark, sf01):
    keys = stored_keys(spark.read.parquet(f"{sf01}/org_changes.parquet"))
    blocks = size_for(keys.count())
    filt = build(keys, blocks)
    probes = keys.select("org").union(
        spark.range(20000).select(F.concat(F.lit("absent-"), F.col("id").cast("string")).alias("org"))
    )
    answered = might_contain(probes, filt, blocks)
    stored = answered.where(~F.col("org").startswith("absent-"))
    assert stored.where(~F.col("maybe")).count() == 0
    false_hits = answered.where(F.col("org").startswith("absent-") & F.col("maybe")).count()
    assert false_hits / 20000 < 0.01


def _brute_force_clusters(keyed_rows):
    from keyloom.operators.entities import normalize_name
    import re

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def host(w):
        s = re.sub(r"^[a-z][a-z0-9+.-]*://", "", (w or "").lower())
        s = re.sub(r"^www\.", "", s)
        return s.split("/", 1)[0]

    owners = {}
    for r in keyed_rows:
        if r.org == "":
            continue
        find(r.org)
        attrs = [("k", r.org.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))]
        if host(r.website):
            attrs.append(("h", host(r.website)))
        if normalize_name(r.name):
            attrs.append(("n", normalize_name(r.name)))
        for a in attrs:
            if a in owners:
                parent[find(r.org)] = find(owners[a])
            else:
                owners[a] = r.org
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members, key=lambda s: s.encode()), len(members))
    return out


def test_entity_clusters_match_union_find(spark, sf001):
    keyed = rec.latest_by_key(spark.read.parquet(f"{sf001}/org_changes.parquet"))
    want = _brute_force_clusters(keyed.collect())
    got = {r.org: (r.cluster, r.size) for r in entity_clusters(keyed).collect()}
    assert got == want
    assert attribute_edges(keyed).where(F.col("attr").startswith("k:")).count() > 0


def test_record_sample_is_repeatable_and_exact(spark, sf01):
    a = record_plans.record_sample(spark, sf01)
    b = record_plans.record_sample(spark, sf01)
    assert sorted(r.org for r in a.collect()) == sorted(r.org for r in b.collect())
    latest = record_plans.latest_by_key(spark, sf01)
    assert a.exceptAll(latest).count() == 0
    n = latest.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_approx_results_within_bounds(spark, sf01):
    from keyloom.plans import sharding, validation

    est = {r.shard: r.keys_est for r in sharding.approx_distinct_keys(spark, sf01).collect()}
    exact = {r.shard: r.keys for r in sharding.shard_histogram(spark, sf01).collect() if r.keys > 0}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
    counts = validation.domain_counts(spark, sf01).collect()
    totals = {}
    for r in counts:
        totals[r.domain] = totals.get(r.domain, 0) + r.n
    top = {(r.domain, r.value): r.n_est for r in validation.approx_top_values(spark, sf01).collect()}
    for r in counts:
        share = r.n / totals[r.domain]
        if share >= 0.01:
            assert abs(top[(r.domain, r.value)] - r.n) <= 0.05 * r.n
        if share < 0.005:
            assert (r.domain, r.value) not in top
